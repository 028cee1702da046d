"""Read a large byte stream by offset, buffering only the range in use."""

from __future__ import annotations

import re
from collections.abc import Iterable

_SEARCH_STEP = 2**14
_MAX_MATCH_BYTES = 64


class ByteStream:
    """Buffered reader over the first ``size`` bytes of consecutive, lazily fetched blocks."""

    def __init__(self, blocks: Iterable[bytes], size: int):
        self.size = size
        self._blocks = iter(blocks)
        self._held, self._held_from = bytearray(), 0

    def read(self, start: int, count: int) -> bytes:
        """Read ``count`` bytes, or fewer at end of stream. ``start`` must not be released yet."""
        while self._held_from + len(self._held) < min(start + count, self.size):
            block = next(self._blocks, None)
            if block is None:
                self.size = self._held_from + len(self._held)
            else:
                self._held += block
        end = min(start + count, self.size)
        return bytes(
            memoryview(self._held)[start - self._held_from : end - self._held_from]
        )

    def release(self, position: int) -> None:
        """Discard the buffered bytes before ``position``, which must all have been read."""
        del self._held[: position - self._held_from]
        self._held_from = position

    def skip_to(self, pattern: re.Pattern, start: int) -> int:
        """Return the offset of the next match, or of the end of the stream if there is none.

        Matches must fit in `_MAX_MATCH_BYTES`. Bytes before the returned offset may be released.
        """
        while window := self.read(start, _SEARCH_STEP + _MAX_MATCH_BYTES):
            match = pattern.search(window)
            if match and match.start() < _SEARCH_STEP:
                return start + match.start()
            start += min(len(window), _SEARCH_STEP)
            self.release(start)
        return start
