import random

from medreg.llm.line_dedup import remove_repeated_lines
from tests.llm.samples import clashing, frame


def brute(rows, run):
    seen, out = set(), []
    for i, text in rows:  # by rising id
        lines = (text or "").split("\n")
        solid = [k for k, line in enumerate(lines) if line.strip()]
        gone = set()
        for at in range(len(solid) - run + 1):
            window = tuple(lines[k].strip() for k in solid[at:at + run])
            if window in seen:
                gone |= set(solid[at:at + run])
            seen.add(window)
        out.append((i, text if text is None else "\n".join(x for k, x in enumerate(lines) if k not in gone)))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(4)
    passages = [[f"passage {p} line {k}" for k in range(6)] for p in range(5)]
    rows = []
    for i in range(60):
        lines = [rng.choice(["common line", "", f"own {i} {k}", " common line "]) for k in range(rng.randrange(9))]
        for p in rng.sample(passages, rng.randrange(3)):
            lines[rng.randrange(len(lines) + 1):0] = p[rng.randrange(4):]
        rows.append((i, "\n".join(lines)))
    rows += [(60, None), (61, ""), (62, "a\nb\nc\nd\na\nb\nc\r\n"), (63, rows[5][1]), (64, "x\n" * 50)]
    docs = clashing(frame(spark, rows))
    got = remove_repeated_lines(docs)
    assert got.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in got.collect()) == brute(rows, 3)


def test_null_ids_and_empty_table(spark):
    rows = [(None, "a\nb\nc\nd"), (4, "a\nb\nc")]
    got = remove_repeated_lines(frame(spark, rows)).collect()
    assert {r.doc_id: r.text for r in got} == {None: "d", 4: "a\nb\nc"}
    assert remove_repeated_lines(frame(spark, [])).collect() == []


def test_long_passages_on_few_lines(spark):
    def line(name, n):
        return " ".join(f"{name}{k}" for k in range(n))

    long, half, rest, short = line("a", 51), line("b", 30), line("c", 21), line("d", 50)
    rows = [(0, f"{long}\n{half}\n{rest}\n{short}"), (1, long), (2, f"own\n\n{half}\n{rest}\nend"), (3, short), (4, f"{half}\nown"),
            (5, f"x\n{long}\n{half}\ny"), (6, f"{rest}\n{half}"), (7, f"{rest}\n{half}")]
    got = {r.doc_id: r.text for r in remove_repeated_lines(frame(spark, rows)).collect()}
    assert got == {**dict(rows), 1: "", 2: "own\n\nend", 5: "x\ny", 7: ""}


def test_covering_windows_find_every_run(spark):
    rng = random.Random(6)
    lines = [" ".join(f"{k}" for _ in range(rng.choice([1, 2, 3, 5, 9]))) for k in range(9)]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(9)))) for i in range(80)]
    seen, expected = set(), {}
    for i, text in rows:
        held, gone = text.split("\n") if text else [], set()
        for at in range(len(held)):
            for n in range(1, min(4, len(held) - at) + 1):
                window = tuple(held[at:at + n])
                if window in seen and (n == 4 or len(" ".join(window).split()) > 6):
                    gone |= set(range(at, at + n))
                seen.add(window)
        expected[i] = "\n".join(x for k, x in enumerate(held) if k not in gone)
    got = remove_repeated_lines(frame(spark, rows), run=4, words=6).collect()
    assert {r.doc_id: r.text for r in got} == expected
