"""Greedy longest-match token counts in one pass over each word.

The vocabulary is a trie. Where no child fits the next symbol, a failure link leads to the node of what remains after
the tokens that are certain by then, and the node holds how many these are. So no symbol is read twice and no token is
built.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

#: Words whose counts a worker keeps at once, and the longest word it keeps.
_KEPT_WORDS, _KEPT_LENGTH = 500_000, 64
#: Letters, single digits, and runs of marks are words of their own.
_WORD = re.compile(r"[^\W\d_]+|\d|(?:[^\w\s]|_)+")


class LongestMatch:
    """Counts the tokens of a word when the longest vocabulary entry is taken again and again from its start.

    `end` is the symbol that follows each word, as entries have it that fit only there ("" if there is none). A word
    that the entries don't cover counts as one token.
    """

    def __init__(self, vocabulary: Iterable[str], end: str = ""):
        self.end = end
        self.children: list[dict[str, int]] = [{}]
        self.fail, self.popped = [-1], [0]
        entries = set()
        for entry in filter(None, vocabulary):
            node = 0
            for symbol in entry:
                node = self.children[node].setdefault(symbol, len(self.children))
                if node == len(self.children):
                    self.children.append({})
            entries.add(node)
        self.fail, self.popped = [-1] * len(self.children), [0] * len(self.children)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for symbol, node in self.children[parent].items():
                waiting.append(node)
                if node in entries:
                    self.fail[node], self.popped[node] = 0, 1
                    continue
                count, at = self.popped[parent], self.fail[parent]
                while at >= 0 and symbol not in self.children[at]:
                    count, at = count + self.popped[at], self.fail[at]
                if at >= 0:
                    self.fail[node], self.popped[node] = self.children[at][symbol], count

    def count(self, word: str) -> int:
        node = total = 0
        for symbol in word + self.end:
            while symbol not in self.children[node]:
                total, node = total + self.popped[node], self.fail[node]
                if node < 0:
                    return 1
            node = self.children[node][symbol]
        while node > 0:
            total, node = total + self.popped[node], self.fail[node]
        return total if node == 0 else 1


def byte_vocabulary(tokenizer_json: str, end: str) -> list[str]:
    """Entries of a byte-level tokenizer file, one character (0 to 255) a byte, with `end` for its end-of-word mark.

    Such files write printable bytes as themselves and the others, in order, as characters from 256 on.
    """
    model = json.loads(tokenizer_json)["model"]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): chr(b) for b in printable}
    byte |= {chr(256 + k): chr(b) for k, b in enumerate(sorted(set(range(256)) - set(printable)))}
    suffix = model["end_of_word_suffix"]
    whole = lambda entry: "".join(map(byte.__getitem__, entry))
    return [whole(x.removesuffix(suffix)) + end if x.endswith(suffix) else whole(x) for x in model["vocab"]]


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """doc_id, n_words and n_tokens of every document: greedy longest match over lower-cased words.

    Null and empty texts have 0 of both. Rows that repeat a doc_id stay.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = "Ā"
        automaton = LongestMatch(byte_vocabulary(tokenizer_json, end), end)
        known: dict[str, complex] = {}

        def counts(word: str) -> complex:
            """Words and tokens in what stands between white space, as the two parts of one number."""
            parts = _WORD.findall(word)
            found = complex(len(parts), sum(automaton.count(part.encode().decode("latin-1")) for part in parts))
            if len(word) <= _KEPT_LENGTH:
                known[word] = found
            return found

        for batch in batches:
            totals = []
            for text in batch["text"]:
                words = (text or "").lower().split()
                if len(known) > _KEPT_WORDS:
                    known.clear()
                totals.append(sum([known.get(word) or counts(word) for word in words], 0j))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": [int(x.real) for x in totals], "n_tokens": [int(x.imag) for x in totals]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(counted, f"doc_id {kind}, n_words long, n_tokens long")
