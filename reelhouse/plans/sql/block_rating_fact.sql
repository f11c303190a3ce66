SELECT * FROM block_fact
