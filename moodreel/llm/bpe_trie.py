"""Batch byte-pair encoding using a single depth-first traversal of a trie of words.

Every prefix of an encoding is itself the encoding of the text it covers. Each trie node therefore only needs the last
token of its prefix: the unique token that ends there and would not merge with the preceding token, which is already
known from an ancestor. This computation is shared by all words with a common prefix.

Tokens are indexed in creation order: 256 bytes, 256 end-of-word bytes, and then one token per merge.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

WORD_END = 256
N_SYMBOLS = 512

_NO_MERGE_RANK = 2**31
# Start-of-word sentinel, which is never part of a merge.
_START = -1
_PAIR_CACHE_SIZE = 2**19


class _MemoDict(dict):
    """A dictionary that computes and caches missing values on first access."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self[key] = self._compute(key)
        return value


class TrieEncoder:
    """Encodes words using `merges`, a list of token index pairs in priority order."""

    def __init__(self, merges: Sequence[tuple[int, int]]):
        self._parts = [None] * N_SYMBOLS + list(merges)
        self._merged = {pair: token for token, pair in enumerate(merges, N_SYMBOLS)}
        # Token texts have one character per symbol. Skip unreachable tokens, which other merges always preempt.
        token_texts = {symbol: chr(symbol) for symbol in range(N_SYMBOLS)}
        for token, (left, right) in enumerate(merges, N_SYMBOLS):
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right, until=token)
            ):
                token_texts[token] = token_texts[left] + token_texts[right]
        self._tokens = {text: token for token, text in token_texts.items()}
        self._lengths = [
            len(token_texts.get(token, "")) for token in range(len(self._parts))
        ]
        self._beginnings = {
            text[:end] for text in self._tokens for end in range(len(text) + 1)
        }
        self._matchers = _MemoDict(self._matcher)
        self._may_precede = _MemoDict(
            lambda token: _MemoDict(partial(self._stay_apart, right=token))
        )

    def encode(self, words: Sequence[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Yield (word, tokens) pairs in traversal order. The words must be distinct and non-empty."""
        if sum(map(len, self._may_precede.values())) > _PAIR_CACHE_SIZE:
            for cache in self._may_precede.values():
                cache.clear()
        # Track the last token of each node on the current path.
        last_tokens = [_START] * (max(map(len, words), default=0) + 1)
        lengths = self._lengths
        stack = [
            (0, self._matchers[""][0], symbol, child)
            for symbol, child in _build_trie(words).items()
        ]
        while stack:
            depth, transitions, first_symbol, node = stack.pop()
            is_leaf = isinstance(node, bytes)
            for symbol in (
                (*node[depth:-1], WORD_END + node[-1]) if is_leaf else (first_symbol,)
            ):
                depth += 1
                transitions, candidates = transitions[symbol]
                for token, length, may_precede in candidates:
                    if may_precede[last_tokens[depth - length]]:
                        break
                last_tokens[depth] = token
            if not is_leaf:
                stack += [
                    (depth, transitions, symbol, child)
                    for symbol, child in node.items()
                ]
                continue
            tokens = []
            while depth:
                tokens.append(token := last_tokens[depth])
                depth -= lengths[token]
            tokens.reverse()
            yield node, tokens

    def _matcher(
        self, prefix: str
    ) -> tuple[_MemoDict, list[tuple[int, int, _MemoDict]]]:
        """Build the automaton state for a token prefix: its transitions and the tokens that are suffixes of it."""

        def get_next_state(symbol: int) -> tuple:
            suffix = prefix + chr(symbol)
            while suffix not in self._beginnings:
                suffix = suffix[1:]
            return self._matchers[suffix]

        suffixes = (
            (self._tokens.get(prefix[start:]), len(prefix) - start)
            for start in range(len(prefix))
        )
        candidates = [
            (token, length, self._may_precede[token])
            for token, length in suffixes
            if token is not None
        ]
        return _MemoDict(get_next_state), candidates

    def _stay_apart(self, left: int, right: int, until: int = _NO_MERGE_RANK) -> bool:
        """Check that no merge ranked before `until` spans the two tokens, by undoing their merges in reverse order."""
        while self._merged.get((left, right), _NO_MERGE_RANK) >= until:
            if left < N_SYMBOLS and right < N_SYMBOLS:
                return True
            if left > right:
                until, left = left, self._parts[left][1]
            else:
                # When the same merge applies at two positions, the leftmost takes precedence.
                until, right = right + 1, self._parts[right][0]
        return False


def _build_trie(words: Iterable[bytes]) -> dict:
    """Build a trie of nested dicts keyed by symbol. Each word is stored as a leaf at its shortest unique prefix."""
    root = {}
    for word in words:
        node, last_index = root, len(word) - 1
        for depth, byte in enumerate(word):
            symbol = byte + WORD_END if depth == last_index else byte
            child = node.setdefault(symbol, word)
            if child is word:
                break
            if isinstance(child, bytes):
                child = node[symbol] = {
                    child[depth + 1] + WORD_END * (depth + 2 == len(child)): child
                }
            node = child
    return root
