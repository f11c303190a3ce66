"""Handle the texts of an Arrow batch in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
TEXT_BLOCK = 4 << 20


def text_blocks(texts: pa.StringArray, size: int = TEXT_BLOCK) -> Iterator[pa.StringArray]:
    """The texts in order, in blocks of rows; NULL texts become empty."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
        yield texts[at:upto]
        at = upto
