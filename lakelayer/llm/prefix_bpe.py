"""Byte-pair encoding of every prefix of a word, shared between words.

The encoding of a prefix is the encoding of a shorter prefix plus one last token.
Of the tokens that could come last, exactly one stays apart from the token before
it when the two are merged on their own, so a forward pass finds it without
starting again. Words that begin alike share their forward states: taken in sorted
order they form a trie, walked depth first, and only the part after the common
beginning is computed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator


class PrefixBpe:
    """``ranks``: merged token -> order of its merge. ``halves``: the two tokens it is merged
    from, or None if merging never makes it. ``strict``: only those two halves merge to it,
    rather than any two tokens that spell it."""

    def __init__(self, ranks: dict[str, int], halves: Callable[[str], tuple[str, str] | None], strict: bool):
        self._ranks, self._halves, self._strict = ranks, halves, strict
        # By a token's last two characters, the lengths to try, longest first.
        lengths: dict[str, set[int]] = {}
        for token in ranks:
            lengths.setdefault(token[-2:], {1}).add(len(token))
        self._lengths = {tail: sorted(found, reverse=True) for tail, found in lengths.items()}
        self._apart: dict[tuple[str, str], bool] = {}

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the symbols of ``left + right`` ends in these two tokens."""
        ranks, limit = self._ranks, float("inf")
        while True:
            across = ranks.get(left + right)
            if across is not None and across < limit and (not self._strict or self._halves(left + right) == (left, right)):
                return False
            # Undo the later of the two last merges; of equal ones, the right one is later.
            made_left, made_right = ranks.get(left, -1), ranks.get(right, -1)
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                limit, left = made_left, self._halves(left)[1]
            else:
                limit, right = made_right + 1, self._halves(right)[0]

    def walk(self, words: Iterable[str]) -> Iterator[tuple[str, list[str], list[int]]]:
        """For each of the sorted ``words``: the last token and the token count of all its prefixes.

        The lists are reused for the next word; entry ``i`` belongs to the first ``i`` characters.
        """
        last, counts, before = [""], [0], ""
        ranks, apart, lengths = self._ranks, self._apart, self._lengths
        for word in words:
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1:], counts[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for length in lengths.get(word[end - 2:end], (1,)) if end > 1 else (1,):
                    start = end - length
                    if start < 0:
                        continue
                    token = word[start:end]
                    if length > 1 and (token not in ranks or self._halves(token) is None):
                        continue
                    if start:
                        pair = (last[start], token)
                        fits = apart.get(pair)
                        if fits is None:
                            if len(apart) > 1 << 20:
                                apart.clear()
                            fits = apart[pair] = self._stay_apart(*pair)
                        if not fits:
                            continue
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
            before = word
            yield word, last, counts
