"""Token alignment, fingerprint classes and vector codes against plain versions that follow the definitions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from reachlens.llm import golay_dedup, vector_codes


def plain_alignment(texts, folder):
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    rows = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        b = second.encode(text or "")
        a_bytes = [bytes(letters[c] for c in token) for token in a.tokens]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode() for k, p in zip(b, map(second.id_to_piece, b))]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            rows.append(([], [], [], []))
            continue
        ends = [np.cumsum([len(x) for x in side]).tolist() for side in (a_bytes, b_bytes)]
        groups, links, i, j = [], [], 0, 0
        for end in sorted({*ends[0]} & {*ends[1]}):
            p, q = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(f"{','.join(map(str, a.ids[i:p]))}|{','.join(map(str, b[j:q]))}")
            links.append((a.ids[p - 1], b[q - 1]))
            i, j = p, q
        rows.append((a.ids, b, groups, links))
    count = Counter(link for row in rows for link in row[3])
    top = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    return [
        (len(a), len(b), len(groups), len(links), sum(count[x] == top[x[1]] for x in links), sum(count[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for a, b, groups, links in rows
    ]


def plain_fingerprint(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(run, seed=42) for run in runs]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_keys_meet_within_three_bits():
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(3000)]
    near = [v ^ sum(1 << bit for bit in rng.sample(range(64), k % 4)) for k, v in enumerate(values)]
    near += [v ^ sum(1 << bit for bit in rng.sample(range(k % 4 * 16, k % 4 * 16 + 16), 3)) for k, v in enumerate(values)]
    filed = [{*golay_dedup.segment_keys(np.array([v], np.uint64), False)[0].tolist()} for v in values * 2]
    assert all(keys & {*golay_dedup.segment_keys(np.array([v], np.uint64), True)[0].tolist()} for keys, v in zip(filed, near, strict=True))


def plain_codes(vectors, parts=8, entries=16, rounds=6):
    cells = {k: [math.floor(4096 * x) for x in v] for k, v in vectors.items()}
    width = len(next(iter(cells.values()))) // parts
    cut = {k: [v[i * width : (i + 1) * width] for i in range(parts)] for k, v in cells.items()}
    books = [[cut[k][i] for k in sorted(cut)[:entries]] for i in range(parts)]
    for step in range(rounds + 1):
        best = {k: [min((sum((x - y) ** 2 for x, y in zip(part, entry)), e) for e, entry in enumerate(books[i])) for i, part in enumerate(v)] for k, v in cut.items()}
        if step < rounds:
            for i in range(parts):
                for e in range(len(books[i])):
                    mine = [cut[k][i] for k in cut if best[k][i][1] == e]
                    if mine:
                        books[i][e] = [sum(column) // len(mine) for column in zip(*mine)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {k: ("".join(f"{e:02x}" for _, e in v), sum(d for d, _ in v)) for k, v in best.items()}, digest


def test_vector_codes(spark):
    rng = random.Random(2)
    centres = [[rng.uniform(-1, 1) for _ in range(16)] for _ in range(9)]
    rows = [(k, [rng.choice([0, 0.01, 0.3]) * rng.gauss(0, 1) + x for x in centres[k % 9]], k % 5 or None, "x") for k in range(700)]
    rows += [(700 + k, rows[3][1], 1, "x") for k in range(300)]  # one very common vector
    unfit = [(-1, None, 1, "x"), (-2, [None] * 16, 1, "x"), (-3, [float("nan")] * 16, 1, "x"), (-4, [float("inf")] + [0.0] * 15, 1, "x"), (2000, [1.0], 1, "x")]
    kinds = "vec_id long, embedding array<double>, label int, error string"
    want, digest = plain_codes({r[0]: r[1] for r in rows})
    got = vector_codes.code_report(spark.createDataFrame(rows + unfit, kinds).repartition(5)).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want and {r.codebooks_sha256 for r in got} == {digest}
    label = {r[0]: r[2] for r in rows}
    assert all(r.label_error == sum(want[k][1] for k in label if label[k] == label[r.vec_id]) for r in got)
    few, digest = plain_codes({r[0]: r[1] for r in rows[:3]})
    got = vector_codes.code_report(spark.createDataFrame(rows[:3], kinds)).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == few and got[0].codebooks_sha256 == digest
    assert vector_codes.code_report(spark.createDataFrame(unfit[:4], kinds)).count() == 0


def test_curve_moves_one_step_at_a_time():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    position = vector_codes.curve_positions(grid, 3)
    assert sorted(position.tolist()) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(position)], axis=0)).sum(1) == 1).all()
