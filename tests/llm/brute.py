"""Plain Python versions of the corpus operators, for small inputs."""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components(ids: list, links: set[tuple[int, int]]) -> list:
    """Smallest id reachable from each position; ``links`` holds pairs of positions."""
    root = list(range(len(ids)))

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        root[top(a)] = top(b)
    least: dict[int, int] = {}
    for i, x in enumerate(ids):
        if x is not None:
            least[top(i)] = min(x, least.get(top(i), x))
    return [least.get(top(i)) for i in range(len(ids))]


def shingles(text: str | None, size: int) -> frozenset:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = WORD.findall(lowered)
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1)))


def near_documents(rows: list[tuple], size: int, percent: int) -> list[tuple]:
    """Rows of ``(doc_id, n_shingles, component_id, kept)`` for rows of ``(doc_id, text)``."""
    sets = [shingles(t, size) for _, t in rows]
    postings: dict = {}
    for i, s in enumerate(sets):
        for x in s:
            postings.setdefault(x, []).append(i)
    shared: dict[tuple[int, int], int] = {}
    for members in postings.values():
        for pair in combinations(members, 2):
            shared[pair] = shared.get(pair, 0) + 1
    links = {(a, b) for (a, b), n in shared.items() if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)}
    ids = [i for i, _ in rows]
    return [(i, len(s), c, i == c) for i, s, c in zip(ids, sets, components(ids, links), strict=True)]


def near_vectors(rows: list[tuple], cosine: float) -> list[tuple]:
    """Rows of ``(vec_id, n_links, component_id, kept)`` for rows of ``(vec_id, embedding)``."""
    def usable(v: list | None) -> bool:
        return v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v)

    good = [i for i, (_, v) in enumerate(rows) if usable(v)]
    unit = np.array([rows[i][1] for i in good], dtype=np.float64)
    unit = unit / np.sqrt((unit**2).sum(1, keepdims=True))
    near = (unit @ unit.T) >= cosine
    np.fill_diagonal(near, False)
    count = dict(zip(good, near.sum(1).tolist(), strict=True))
    links = {(good[a], good[b]) for a, b in zip(*np.nonzero(near), strict=True)}
    ids = [i for i, _ in rows]
    return [(i, count.get(k, 0), c, i == c) for k, (i, c) in enumerate(zip(ids, components(ids, links), strict=True))]


def quality(text: str | None) -> tuple:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed``."""
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    places: dict[tuple, list[int]] = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i : i + 5]), []).append(i)
    repeated = {i + k for p in places.values() if len(p) > 1 for i in p for k in range(5)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
        len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def secrets(text: str | None) -> tuple:
    """``n_assign, n_access, n_hex, base_sha256``."""
    kinds = {
        "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 6),
        "access": (r"AKIA[A-Z0-9]+", re.A, 0, 20),
        "hex": (r"[0-9a-f]+", re.A, 0, 24),
    }
    spans = [
        (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
        for order, (kind, (pattern, flags, group, least)) in enumerate(kinds.items())
        for m in re.finditer(pattern, text or "", flags)
        if len(m.group(group)) >= least
    ]
    joined = ",".join(s for *_, s in sorted(spans))
    count = [sum(order == k for _, order, _ in spans) for k in range(3)]
    return (*count, hashlib.sha256(joined.encode()).hexdigest())


def conversations(rows: list[tuple]) -> dict:
    """``n_turns, turns_sha256, loss_chars, loss_sha256`` per conversation, for ``(conv_id, turn, role, text)``."""
    out: dict = {}
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    for conv in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=order)]
        said = "".join(f"{r}\n{t}\n" for r, t in turns)
        learned = "".join(t for r, t in turns if r == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        out[conv] = (len(turns), digest(said), len(learned), digest(learned))
    return out


def pages(rows: list[tuple]) -> list[tuple]:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` for ``(page_id, html)``."""
    first: dict[bytes, int] = {}
    for i, html in rows:
        data = (html or "").encode()
        first[data] = min(i, first.get(data, i))
    out = []
    for i, html in rows:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        again = first[data] != i
        out.append((i, len(data), digest, "revisit" if again else "response", first[data] if again else None))
    return out


def targets(sizes: dict, weights: tuple = (5, 2, 1), most: float = 3) -> dict:
    """Target of every source by repeated sharing."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in capped]
        left = total - sum(capped.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s: most * sizes[s] for s in free if share[s] > most * sizes[s]}
        if not over:
            return capped | share
        capped |= over


_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


def ranked(docs: list[tuple], items: list[tuple], k: int = 10) -> list[tuple]:
    """Item, rank, document and score of the ``k`` best documents for every item."""
    held = [(d, Counter(_TERM.findall((t or "").translate(_LOWER)))) for d, t in docs]
    held = [(d, terms) for d, terms in held if terms]
    n_docs, n_terms = len(held), sum(terms.total() for _, terms in held)
    df = Counter(t for _, terms in held for t in terms)
    out = []
    for item, text in items:
        asked = set(_TERM.findall((text or "").translate(_LOWER)))
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in asked}
        scores = []
        for d, terms in held:
            m = 10 + 90 * terms.total() * n_docs // n_terms
            score = sum(weight[t] * (10**9 * terms[t] // (1000 * terms[t] + 8 * m)) for t in asked & terms.keys())
            if score:
                scores.append((-score, d is not None, d))
        out += [(item, i + 1, d, -s) for i, (s, _, d) in enumerate(sorted(scores)[:k])]
    return out


def _sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return _sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def manifest(rows: list[tuple]) -> list[tuple]:
    """Results for rows of id, group, leaf and candidate: what ``build_manifest`` returns."""

    def levels(nodes: list[str]) -> list[list[str]]:
        out = [nodes]
        while len(out[-1]) > 1:
            out.append([_sha(*out[-1][i : i + 3]) for i in range(0, len(out[-1]), 3)])
        return out

    groups = defaultdict(list)
    for i, group, node, candidate in rows:
        groups[group].append((i is not None, i, node, candidate))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([r[2] for r in sorted(groups[g])]) for g in names}
    top = levels([trees[g][-1][0] for g in names])
    out = []
    for k, g in enumerate(names):
        for at, (_, i, node, folded) in enumerate(sorted(groups[g])):
            siblings = []
            for tree, j in ((trees[g], at), (top, k)):
                for tier in tree[:-1]:
                    first = j // 3 * 3
                    left, right = tier[first:j], tier[j + 1 : first + 3]
                    siblings += left + right
                    folded, j = _sha(*left, folded, *right), j // 3
            out.append((i, node, trees[g][-1][0], top[-1][0], _sha(*siblings), folded, folded == top[-1][0]))
    return out
