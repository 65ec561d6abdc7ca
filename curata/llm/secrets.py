"""Scanning texts for secrets with one automaton for all rules.

The regular expression of each rule becomes an automaton over bytes by subset construction.  Their
product is minimised and stored as transition arrays, so one pass over a text's bytes follows all
rules at once and reports where a match of a rule ends.  The same automaton's states, followed
backwards from there, give the start.

A rule matches leftmost and longest, and goes on after its last match.  Its pattern must end where
it can't go on: a match never needs text beyond its end to be decided, and of two places where it
might begin the earlier one always wins.  Rules that break this are refused when compiled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the fewest characters that ``group`` must have."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


#: Values assigned to credential names, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: What follows a private key's first line: encryption headers, then base64 text.  It may be broken
#: into lines, indented, quoted or written with escapes, and ends before the dashes of the last line.
_KEY_BODY = (
    r"""(?:(?:[\x20\t\r\n"'>]|\\[rn])*(?:Proc|DEK)-[A-Za-z]*(?::\x20*[A-Z0-9,]*(?:-[A-Z0-9,]*)*)?)*"""
    r"""[A-Za-z0-9+/=\x20\t\r\n"'>\\]*"""
)
#: Access tokens of code hosts, signed web tokens and private keys.
FURTHER_RULES = (
    Rule("host_token", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----" + _KEY_BODY),
)

#: The input after a text's last byte; no pattern takes it.
END = 256


class Pattern:
    """The nondeterministic automaton of one rule."""

    def __init__(self, pattern: str) -> None:
        self.edges: list[list[tuple[frozenset[int] | None, int]]] = [[]]
        self.accept = self._add(re._parser.parse(pattern), 0, False)
        self.start = self.closure({0})
        self.back: list[list[tuple[frozenset[int] | None, int]]] = [[] for _ in self.edges]
        for a, out in enumerate(self.edges):
            for taken, b in out:
                self.back[b].append((taken, a))

    def _node(self) -> int:
        self.edges.append([])
        return len(self.edges) - 1

    def _step(self, at: int, taken: frozenset[int] | None) -> int:
        to = self._node()
        self.edges[at].append((taken, to))
        return to

    def _add(self, tree, at: int, either_case: bool) -> int:
        for op, value in tree:
            name = str(op)
            if name in ("LITERAL", "IN"):
                at = self._step(at, _byte_set(name, value, either_case))
            elif name == "SUBPATTERN":
                at = self._add(value[3], at, either_case or bool(value[1] & re.IGNORECASE))
            elif name == "BRANCH":
                end = self._node()
                for option in value[1]:
                    self.edges[self._add(option, self._step(at, None), either_case)].append((None, end))
                at = end
            elif name == "MAX_REPEAT":
                least, most, inner = value
                for _ in range(least):
                    at = self._add(inner, at, either_case)
                if most == re._constants.MAXREPEAT:
                    loop = self._step(at, None)
                    self.edges[self._add(inner, loop, either_case)].append((None, loop))
                    at = self._step(loop, None)
                else:
                    ends = [at]
                    for _ in range(most - least):
                        ends.append(self._add(inner, ends[-1], either_case))
                    at = self._node()
                    for end in ends:
                        self.edges[end].append((None, at))
            else:
                raise ValueError(f"a secret rule can't use {name}")
        return at

    def closure(self, nodes: set[int], back: bool = False) -> frozenset[int]:
        found, todo = set(nodes), list(nodes)
        while todo:
            for taken, to in (self.back if back else self.edges)[todo.pop()]:
                if taken is None and to not in found:
                    found.add(to)
                    todo.append(to)
        return frozenset(found)

    def move(self, nodes: frozenset[int], byte: int, back: bool = False) -> frozenset[int]:
        edges = self.back if back else self.edges
        return self.closure({to for n in nodes for taken, to in edges[n] if taken and byte in taken}, back)

    def first_start(self, data: bytes, end: int, least: int) -> int:
        """Where the match that ends at ``end`` begins: the first place from ``least`` on."""
        nodes, found = self.closure({self.accept}, back=True), end
        for i in range(end - 1, least - 1, -1):
            nodes = self.move(nodes, data[i], back=True)
            if not nodes:
                break
            if 0 in nodes:
                found = i
        return found


def _byte_set(name: str, value, either_case: bool) -> frozenset[int]:
    taken: set[int] = set()
    negated = False
    for op, x in [("LITERAL", value)] if name == "LITERAL" else value:
        if str(op) == "NEGATE":
            negated = True
        elif str(op) in ("LITERAL", "RANGE"):
            taken.update(range(x[0], x[1] + 1) if str(op) == "RANGE" else [x])
        else:
            raise ValueError(f"a secret rule can't use {op}")
    if max(taken) > 127:
        raise ValueError("secret rules are for ASCII text")
    if either_case:
        taken |= {ord(c) for b in taken for c in (chr(b).lower(), chr(b).upper())}
    return frozenset(set(range(256)) - taken if negated else taken)


def _search_states(pattern: Pattern, letters: list[int]) -> list[list[tuple[int, bool]]]:
    """The automaton that looks for a pattern anywhere: by state and letter, the next state and
    whether a match has just ended."""
    # A state holds what each possible start, earliest first, has reached, and if the first matched.
    initial = ((), False)
    states, todo, table = {initial: 0}, [initial], []
    for state in todo:  # grows as states are found
        row = []
        for letter in letters:
            (reached, matched), ended = state, False
            if matched:
                after = pattern.move(reached[0], letter)
                if not after:
                    (reached, matched), ended = initial, True
                elif pattern.accept not in after:
                    raise ValueError("the end of a match would depend on later text")
                else:
                    following = ((after,), True)
            if not matched:
                groups, seen = [], set()
                for nodes in (*reached, pattern.start):
                    if after := pattern.move(nodes, letter) - seen:
                        groups.append(after)
                        seen |= after
                places = [i for i, nodes in enumerate(groups) if pattern.accept in nodes]
                if places and places[0]:
                    raise ValueError("a later start would match before an earlier one")
                following = ((groups[0],), True) if places else (tuple(groups), False)
            if following not in states:
                states[following] = len(states)
                todo.append(following)
            row.append((states[following], ended))
        table.append(row)
    return table


class Scanner:
    """All rules as one minimal automaton, and the scan with it."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.rules = rules
        self.patterns = [Pattern(r.pattern) for r in rules]
        self.exact = [re.compile(r.pattern.encode()) for r in rules]
        # Bytes that every pattern treats alike are one letter.
        taken = list({t for p in self.patterns for out in p.edges for t, _ in out if t})
        alike: dict[tuple[bool, ...], int] = {}
        self.letter = [alike.setdefault(tuple(b in t for t in taken), len(alike)) for b in range(256)] + [len(alike)]
        letters = [self.letter.index(k) for k in range(len(alike))] + [END]
        after, ended = self._product([_search_states(p, letters) for p in self.patterns])
        after, ended = _minimal(after, ended)
        # Where a match ends, the entry points past the states to what has ended.
        self.n_states, self.events = len(after), []
        found: dict[tuple[int, int], int] = {}
        rows = after.tolist()
        for state, letter in np.argwhere(ended).tolist():
            event = (rows[state][letter], int(ended[state, letter]))
            rows[state][letter] = self.n_states + found.setdefault(event, len(found))
        self.events = [(state, [k for k in range(len(rules)) if which >> k & 1]) for state, which in found]
        self.transitions = [[row[k] for k in self.letter] for row in rows]

    @staticmethod
    def _product(tables: list[list[list[tuple[int, bool]]]]) -> tuple[np.ndarray, np.ndarray]:
        initial = (0,) * len(tables)
        states, todo, after, ended = {initial: 0}, [initial], [], []
        for state in todo:  # grows as states are found
            after.append([])
            ended.append([])
            for steps in zip(*(table[s] for table, s in zip(tables, state, strict=True)), strict=True):
                following = tuple(s for s, _ in steps)
                if following not in states:
                    states[following] = len(states)
                    todo.append(following)
                after[-1].append(states[following])
                ended[-1].append(sum(e << k for k, (_, e) in enumerate(steps)))
        return np.array(after), np.array(ended)

    def ends(self, data: bytes) -> Iterator[tuple[int, int]]:
        """Rule and place of each end of a match, before any check of lengths."""
        transitions, n, state = self.transitions, self.n_states, 0
        for i, byte in enumerate(data):
            state = transitions[state][byte]
            if state >= n:
                state, which = self.events[state - n]
                for k in which:
                    yield k, i
        state = transitions[state][END]
        if state >= n:
            for k in self.events[state - n][1]:
                yield k, len(data)

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """Rule, start and end of each secret in code points, by start and then by rule."""
        data, after, found = text.encode("utf-8", "surrogatepass"), [0] * len(self.rules), []
        for k, end in self.ends(data):
            start = self.patterns[k].first_start(data, end, after[k])
            after[k] = end
            value = self.exact[k].fullmatch(data, start, end)
            if len(value[self.rules[k].group]) >= self.rules[k].least:
                found.append((k, start, end))
        if found and not data.isascii():
            place = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
            found = [(k, int(place[a]), int(place[b])) for k, a, b in found]
        return sorted(found, key=lambda x: (x[1], x[0]))


def _minimal(after: np.ndarray, ended: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no input tells apart; the first state stays first."""
    group, n = np.unique(ended, axis=0, return_inverse=True)[1].ravel(), 0
    while group.max() + 1 > n:
        n = group.max() + 1
        group = np.unique(np.column_stack([group, group[after]]), axis=0, return_inverse=True)[1].ravel()
    first = np.unique(group, return_index=True)[1]
    order = np.argsort(first)
    number = np.argsort(order)
    return number[group[after[first[order]]]], ended[first[order]]


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


_FOUND = "array<struct<kind: string, start: long, stop: long>>"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FURTHER_RULES) -> DataFrame:
    """The secrets in each text of ``docs`` (doc_id, text), with the columns doc_id and ``secrets``:
    their kinds and places in characters, by start and then in the order of the rules.

    A null or empty text has none.  Every row is scanned for itself, repeated ones too.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = scanner(rules).spans
        for batch in batches:
            found = [
                [{"kind": rules[k].kind, "start": a, "stop": b} for k, a, b in spans(text.as_py() or "")]
                for text in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(_SPAN))], ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, secrets {_FOUND}")


def redact(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FURTHER_RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in angle brackets, where secrets
    overlap by the kind of the first; all rows and other columns stay as they are."""

    def clean(text: str | None, spans) -> str | None:
        found = spans(text or "")
        if not found:
            return text
        out, at = [], 0
        for k, start, end in found:
            if start >= at:
                out += [text[at:start], f"<{rules[k].kind}>"]
            at = max(at, end)
        return "".join([*out, text[at:]])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = scanner(rules).spans
        for batch in batches:
            texts = pa.array([clean(t.as_py(), spans) for t in batch.column("text")], batch.schema.field("text").type)
            yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)

    return docs.mapInArrow(scan, docs.schema)
