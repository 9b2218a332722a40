"""Convert texts to code point arrays for character n-gram models."""

from collections.abc import Sequence

import numpy as np

SPACE = ord(" ")


def letter_codes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the lowercased texts and the source text index of each code point.

    Non-letters are replaced with spaces, and each text is padded with a space at both ends. Null is treated as empty.
    """
    padded = [f" {(text or '').lower()} " for text in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(codes.view("<U1"))
    text_indices = np.repeat(
        np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
    )
    return np.where(is_letter, codes, np.uint32(SPACE)), text_indices
