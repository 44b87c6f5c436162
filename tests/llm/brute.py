"""Plain versions of the corpus operators for small inputs."""

import re
from collections import Counter, defaultdict

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def quality(text):
    """Words, their characters, symbols, repeated lines, words in repeated windows."""
    text = text or ""
    words = WORDS.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def repeats(texts, length=100):
    """Texts in order as bytes: for each, the flags of its removed bytes."""
    seen, result = set(), []
    for data in texts:
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            piece = data[i : i + length]
            if piece in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(piece)
        result.append(gone)
    return result


def shingles(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(texts):
    """``{id: text}`` to ``{id: smallest id of its group}``, by every pair that
    shares a shingle."""
    sets = {i: shingles(t) for i, t in texts.items()}
    holders = defaultdict(list)
    for i, found in sets.items():
        for s in found:
            holders[s].append(i)
    shared = Counter((a, b) for ids in holders.values() for k, a in enumerate(ids) for b in ids[k + 1 :])
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (a, b), both in shared.items():
        if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: find(i) for i in texts}


def line_key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))


def without_shared_lines(texts, min_chars=20, min_docs=3):
    """``{id: text}`` to ``{id: text that stays}``."""
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[line_key(line)].add(i)
    stays = lambda i, key: len(key) < min_chars or len(holders[key]) < min_docs or max(holders[key]) == i
    return {i: "\n".join(x for x in (t or "").split("\n") if stays(i, line_key(x))) for i, t in texts.items()}


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(counts, ratio=5):
    """``{word: n}`` to ``{word: (n_near, form, root)}``."""
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= ratio * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (len(near[w]), form.get(w), root(w)) for w in counts}


def aligned(sides):
    """``{id: (a tokens, b tokens)}``, each a list of (id, bytes), to ``{id: (groups
    as text, links of most widespread pairs, sum of pair counts)}``."""
    groups, links = {}, {}
    for i, (a, b) in sides.items():
        found, links[i] = [], []
        while a:
            x, y = [a[0]], [b[0]]
            a, b = a[1:], b[1:]
            while (more := sum(len(t) for _, t in x) - sum(len(t) for _, t in y)) != 0:
                side, rest = (x, a) if more < 0 else (y, b)
                side.append(rest.pop(0))
            found.append("|".join(",".join(str(k) for k, _ in side) for side in (x, y)))
            links[i] += [(p, q) for p, _ in x for q, _ in y]
        groups[i] = ";".join(found)
    docs = Counter(pair for found in links.values() for pair in set(found))
    most = defaultdict(int)
    for (p, _), n in docs.items():
        most[p] = max(most[p], n)
    return {i: (groups[i], sum(docs[x] == most[x[0]] for x in found), sum(docs[x] for x in found)) for i, found in links.items()}
