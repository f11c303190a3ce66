SELECT * FROM integrated_dates
