"""Brute-force Python versions of the text rules, used only to check the Spark jobs."""

from __future__ import annotations

import regex

WS = " \t\n\x0b\f\r"
SENTENCE = regex.compile(r"[ \t\n\x0b\f\r]*[^ \t\n\x0b\f\r][^\n]*?(?:[.!?]+(?:[ \t\n\x0b\f\r]|\Z)|\n|\Z)")
TOKEN = regex.compile(
    r"[ \t\n\x0b\f\r]*(?:https?://[^ \t\n\x0b\f\r]+|@[A-Za-z0-9_]+|[\p{L}\p{N}]+(?:['./-][\p{L}\p{N}]+)*|[^ \t\n\x0b\f\r])"
)


def sentences(text: str):
    out, pos = [], 0
    for m in SENTENCE.finditer(text):
        assert m.start() == pos, "sentence pieces must tile the text"
        piece = m.group(0)
        body = piece.strip(WS)
        begin = pos + (len(piece) - len(piece.lstrip(WS)))
        out.append((begin, begin + len(body) - 1, body, pos, piece))
        pos = m.end()
    return out


def tokens(text: str):
    out = []
    for s, (_, _, _, start, piece) in enumerate(sentences(text)):
        for m in TOKEN.finditer(piece):
            body = m.group(0).lstrip(WS)
            end = start + m.end() - 1
            out.append((s, end - len(body) + 1, end, body))
    return out


def normalize(term: str) -> str:
    return " ".join(term.strip(WS).split()).lower() if term.strip(WS) else ""


def lexicon_models(rows):
    """{model: {term: label}} with the smallest label per normalized term."""
    out: dict = {}
    for model, term, label in rows:
        t = " ".join(regex.split(r"[ \t\n\x0b\f\r]+", term.strip(WS))).lower()
        if not t:
            continue
        cur = out.setdefault(model, {}).get(t)
        if cur is None or label.encode() < cur.encode():
            out[model][t] = label
    return out


def chunks(text: str, terms: dict):
    """Leftmost-longest matches within sentences: (sentence, begin, end, chunk, label)."""
    toks = tokens(text)
    n_max = max((len(t.split(" ")) for t in terms), default=0)
    out, i = [], 0
    while i < len(toks):
        best = None
        for k in range(1, n_max + 1):
            if i + k > len(toks) or toks[i + k - 1][0] != toks[i][0]:
                break
            key = " ".join(t[3].lower() for t in toks[i:i + k])
            if key in terms:
                best = (k, terms[key])
        if best:
            k, label = best
            b, e = toks[i][1], toks[i + k - 1][2]
            out.append((toks[i][0], b, e, text[b:e + 1], label))
            i += k
        else:
            i += 1
    return out
