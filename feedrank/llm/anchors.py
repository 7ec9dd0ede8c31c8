"""Anchors: content-chosen places by which equal stretches of text find each other."""

from __future__ import annotations

import numpy as np

from feedrank.llm.text_arrays import rolling_prefix, substring_hashes

#: Bytes of the string whose hash makes it an anchor.
ANCHOR_BYTES = 40
#: Starts of strings looked at together; longer texts go through in pieces, so memory does not grow with them.
PIECE = 1 << 17


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Assign every string of ``length`` bytes within a text to an anchor inside it.

    The anchor is the 40-byte string with the lowest hash, the leftmost of
    equals, so equal strings have equal anchors at equal places.  Returns for
    each run of strings with the same anchor: ``start`` of the first string,
    their ``count``, how far ``ahead`` of the first start the anchor lies, the
    anchor's hash as ``key``, and the hash of the ``stretch`` they cover.
    """
    found = []
    for at in range(0, max(1, len(data) - length + 1), PIECE):
        end = min(len(data), at + PIECE + length - 1)  # whole strings for every start in the piece
        piece = _find_in_piece(data[at:end], np.clip(offsets - at, 0, end - at), length)
        piece["start"] = piece["start"] + at
        found.append(piece)
    return {name: np.concatenate([piece[name] for piece in found]) for name in found[0]}


def _find_in_piece(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    starts = np.arange(max(0, len(data) - length + 1))
    text_end = np.repeat(offsets[1:], np.diff(offsets))[: len(starts)]
    inside = np.flatnonzero(starts + length <= text_end)
    if not len(inside):
        none = inside.astype(np.uint64)
        return {"start": inside, "count": inside, "ahead": inside, "key": none, "stretch": none}
    prefix = rolling_prefix(data)
    places = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = substring_hashes(prefix, places, places + ANCHOR_BYTES)
    order = (hashes & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    width, reach, lowest = length - ANCHOR_BYTES + 1, 1, order
    while 2 * reach <= width:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    lowest = np.minimum(lowest[: len(starts)], lowest[width - reach: width - reach + len(starts)])[inside]
    first = np.flatnonzero(np.append(True, (lowest[1:] != lowest[:-1]) | (np.diff(inside) > 1)))
    count = np.diff(first, append=len(inside))
    start = inside[first]
    anchor = (lowest[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return {"start": start, "count": count, "ahead": anchor - start, "key": hashes[anchor],
            "stretch": substring_hashes(prefix, start, start + count + length - 1)}
