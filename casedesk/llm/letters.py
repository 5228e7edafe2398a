"""Text normalization into arrays of letter code points, for character-level models."""

import unicodedata

import numpy as np

WORD_BOUNDARY = 0


class LetterNormalizer:
    """Converts text to lowercase NFC letter code points, with one `WORD_BOUNDARY` around words."""

    def __init__(self) -> None:
        code_points = np.arange(0x110000, dtype=np.uint32)
        self._letter_or_gap = np.where(
            np.strings.isalpha(code_points.view("U1")), code_points, WORD_BOUNDARY
        )

    def __call__(self, text: str) -> np.ndarray:
        normalized = unicodedata.normalize("NFC", f" {text} ".lower())
        letters = self._letter_or_gap.take(
            np.frombuffer(normalized.encode("utf-32-le"), "<u4")
        )
        is_letter = letters != WORD_BOUNDARY
        return letters[np.append(True, is_letter[1:] | is_letter[:-1])]
