"""Byte-pair encoding of many short words at once, by the last tokens of their prefixes.

The last token of an encoded prefix follows from shorter prefixes: it is the
one vocabulary entry that ends the prefix and stands unmerged beside the last
token of what comes before it.  Sorted words form a trie, whose prefixes of
equal length are settled together.
"""

from __future__ import annotations

import numpy as np

from .words import starts_of

NEVER = 1 << 60  # rank of pairs that don't merge


class PrefixEncoder:
    """Encodes words with a byte-level vocabulary and its ranked merges.

    ``tokens`` gives the ids of the vocabulary's tokens by their bytes,
    ``merges`` the ids of left part, right part and whole of each merge.
    """

    def __init__(self, tokens: dict[bytes, int], merges: list[tuple[int, int, int]]):
        self.size = max(tokens.values()) + 1
        left, right, made = np.array(merges, np.int64).reshape(-1, 3).T
        if len(np.unique(made)) < len(made):
            raise ValueError("two merges make the same token")
        keys = left * self.size + right
        self.merge_ranks = np.argsort(keys)
        self.merge_keys = keys[self.merge_ranks]
        # By token: its merge and the parts; single bytes have none.
        self.rank = np.full(self.size, -1)
        self.left, self.right = np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
        self.rank[made], self.left[made], self.right[made] = np.arange(len(made)), left, right
        self.lengths = np.zeros(self.size, np.int64)
        self.lengths[list(tokens.values())] = [len(text) for text in tokens]
        # Whether the token's bytes are encoded as that token.
        self.whole = self.lengths == 1
        apart = self.stay_apart(left, right, np.arange(len(made)))
        for (a, b, token), fits in zip(merges, apart.tolist()):
            self.whole[token] = fits and self.whole[a] and self.whole[b]
        self._link_beginnings(tokens)

    def _link_beginnings(self, tokens: dict[bytes, int]) -> None:
        """Number all beginnings of tokens, each linked to the longest other one that ends it."""
        beginnings = sorted({text[:n] for text in tokens for n in range(len(text) + 1)}, key=len)
        state = {text: n for n, text in enumerate(beginnings)}
        self.fallback = np.zeros(len(state), np.int64)
        self.longest = np.full(len(state), -1)  # token that ends the beginning
        self.shorter = np.full(self.size, -1)   # next shorter token that ends the token
        steps = []
        for n, text in enumerate(beginnings[1:], 1):
            steps.append((state[text[:-1]] << 8 | text[-1], n))
            ending = next(state[text[k:]] for k in range(1, len(text) + 1) if text[k:] in state)
            self.fallback[n] = ending
            token = tokens.get(text)
            if token is None:
                self.longest[n] = self.longest[ending]
            else:
                self.longest[n], self.shorter[token] = token, self.longest[ending]
        self.step_keys, self.step_states = np.array(sorted(steps), np.int64).T.copy()

    def stay_apart(self, left: np.ndarray, right: np.ndarray,
                   used: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge reaches over the border of two tokens while they are made.

        The merges are undone from the last one on.  The symbols at the border
        would join if their merge ranks before those that use them up; of equal
        ranks, the one further left comes first.  ``used`` is the rank of the
        merge that joins the two tokens themselves, if any.
        """
        apart, rows = np.ones(len(left), bool), np.arange(len(left))
        left_used = right_used = np.full(len(left), NEVER) if used is None else used
        while len(rows):
            keys = left * self.size + right
            at = np.minimum(np.searchsorted(self.merge_keys, keys), len(self.merge_keys) - 1)
            rank = np.where(self.merge_keys[at] == keys, self.merge_ranks[at], NEVER)
            joins = (rank < left_used) & (rank <= right_used)
            apart[rows[joins]] = False
            left_rank, right_rank = self.rank[left], self.rank[right]
            open_ = ~joins & (np.maximum(left_rank, right_rank) >= 0)
            rows, left, right, left_used, right_used, left_rank, right_rank = (
                v[open_] for v in (rows, left, right, left_used, right_used, left_rank, right_rank))
            undo_left = left_rank > right_rank
            left_used = np.where(undo_left, left_rank, left_used)
            right_used = np.where(undo_left, right_used, right_rank)
            left, right = (np.where(undo_left, self.right[left], left),
                           np.where(undo_left, right, self.left[right]))
        return apart

    def follow(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The longest beginning of a token that ends each prefix, after one more byte."""
        found, rows = np.zeros(len(states), np.int64), np.arange(len(states))
        while len(rows):
            keys = states << 8 | data
            at = np.minimum(np.searchsorted(self.step_keys, keys), len(self.step_keys) - 1)
            hit = self.step_keys[at] == keys
            found[rows[hit]] = self.step_states[at[hit]]
            open_ = ~hit & (states > 0)
            rows, states, data = rows[open_], self.fallback[states[open_]], data[open_]
        return found

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words as uint32, number of ids of each word); words are sorted and distinct.

        Every further byte of the longest word takes a round, so words should be short.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        starts = starts_of(lengths)
        paths = starts + np.arange(len(words))  # where each word's row of nodes begins in ``node``
        node = np.zeros(len(data) + len(words), np.int64)
        # By node: last token of the prefix, node where that token begins, beginning that ends it.
        last, before, state = (np.zeros(len(data) + 1, np.int64) for _ in range(3))
        last[0], made = -1, 1
        live = np.flatnonzero(lengths)
        depth = 0
        while len(live):
            parent, byte = node[paths[live] + depth], data[starts[live] + depth]
            depth += 1
            new = np.append(True, (parent[1:] != parent[:-1]) | (byte[1:] != byte[:-1]))
            ends = paths[live] + depth
            node[ends] = made - 1 + np.cumsum(new)
            reached = self.follow(state[parent[new]], byte[new])
            state[made:made + len(reached)] = reached
            self._last_tokens(node, ends[new], self.longest[reached], last, before)
            made += len(reached)
            live = live[lengths[live] > depth]
        return self._read_back(node[paths + lengths], last, before)

    def _last_tokens(self, node, ends, token, last, before) -> None:
        """Settle the prefixes at ``ends``, trying the tokens that end them from the longest on."""
        while len(ends):
            if (token < 0).any():
                raise ValueError("a byte is missing from the vocabulary")
            origin = node[ends - self.lengths[token]]
            stands = self.whole[token]
            inner = np.flatnonzero(stands & (origin > 0))
            stands[inner] = self.stay_apart(last[origin[inner]], token[inner])
            last[node[ends[stands]]] = token[stands]
            before[node[ends[stands]]] = origin[stands]
            ends, token = ends[~stands], self.shorter[token[~stands]]

    @staticmethod
    def _read_back(at, last, before) -> tuple[np.ndarray, np.ndarray]:
        """Follow the tokens of each word from its last one to its first."""
        counts, rows, steps = np.zeros(len(at), np.int64), np.arange(len(at)), []
        while (at > 0).any():
            rows, at = rows[at > 0], at[at > 0]
            counts[rows] += 1
            steps.append((rows, last[at]))
            at = before[at]
        ids, ends = np.zeros(int(counts.sum()), np.uint32), np.cumsum(counts)
        for n, (rows, tokens) in enumerate(steps, 1):
            ids[ends[rows] - n] = tokens
        return ids, counts
