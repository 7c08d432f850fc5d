"""Recurring lines, exact and with varying parts, in documents made up for the test."""

import random
import time

from telemetra.llm import line_templates

A = "Posted by alice on 12 May 2021 in the news section of this site"
PASSAGE = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
TEXTS = {1: f"own text one two three four\n{A}\nshort line\n{PASSAGE}", 2: f"{A}\nshort line\nsomething else entirely is here today",
         3: f"{PASSAGE}\n\n{PASSAGE}", 4: None, 5: "", 6: "the same words here again\nthe same words here again", 7: "a b c d e\x0bf"}


def test_first_occurrence_stays(spark):
    rows = [(i, t, "en", len(t or "")) for i, t in TEXTS.items()]
    docs = spark.createDataFrame([*rows, rows[5], (None, PASSAGE, "x", 1)], "doc_id long, text string, lines string, n_chars long")
    out = line_templates.drop_recurring_lines(docs)
    assert out.columns == [*docs.columns, "n_lines_dropped"]
    got = out.collect()
    assert len(got) == docs.count()
    text = {r.doc_id: r.text for r in got}
    whole = {**TEXTS, 2: "short line\nsomething else entirely is here today", 3: ""}
    # the row without an id sorts first and holds the first occurrence of the passage
    assert text == {**whole, 1: f"own text one two three four\n{A}\nshort line", None: PASSAGE}
    assert all(r.n_chars == len(r.text or "") for r in got if r.doc_id)


def test_copies_can_stay_whole(spark):
    docs = spark.createDataFrame([(1, f"{A}\n{PASSAGE}"), (2, f"{A}\n{PASSAGE}")], "doc_id long, text string")
    assert {r.text for r in line_templates.drop_recurring_lines(docs, 0.6).collect()} == {f"{A}\n{PASSAGE}"}
    assert line_templates.drop_recurring_lines(docs.where("false")).count() == 0


def test_short_pages_are_no_copies(spark):
    header, footer = "welcome to the pages of our town", "write to the editors of this page"
    body = {i: " ".join(f"{w}{chr(97 + i)}" for w in PASSAGE.split()[:20]) for i in range(3)}
    pages = [(i, f"{header}\n{body[i]}\n{footer}") for i in range(3)]
    docs = spark.createDataFrame([*pages, (3, pages[1][1])], "doc_id long, text string")
    text = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs, 0.5).collect()}
    # the copy of page 1 is left with the same text as page 1
    assert text == {0: pages[0][1], 1: body[1], 2: body[2], 3: body[1]}


def test_words_may_vary_in_several_places(spark):
    names, topics = "alice bob carol dave erin frank".split(), "sports news music".split()
    posts = [f"Posted by {n} in {t} today" for n in names for t in topics]
    notes = [f"This page about {t} was last changed by {n} and belongs to the archive of {t} since then" for n in names for t in topics]
    own = PASSAGE.split()
    half = " ".join([*own[:35], *(f"{w}x" for w in own[35:])])
    texts = [*posts, *notes, PASSAGE, half]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id for r in line_templates.drop_recurring_lines(docs).collect() if r.text}
    # one line of each kind, and a long line that shares only its first half
    assert left == {0, len(posts), len(texts) - 2, len(texts) - 1}


def test_short_lines_and_scripts_without_spaces(spark):
    passage = "本网站的所有内容均受版权保护未经许可不得转载"
    texts = [f"All rights reserved.\nYes.\n----\n{PASSAGE.split()[i]}" for i in range(12)] + [passage, f"{passage}\n版权所有"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    text = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert text == {0: texts[0], **{i: f"Yes.\n----\n{PASSAGE.split()[i]}" for i in range(1, 12)}, 12: passage, 13: "版权所有"}


def _left(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    return [r.text for r in sorted(line_templates.drop_recurring_lines(docs).collect())]


def test_facts_in_similar_lines_stay(spark):
    rows = [f"Train {n} to {to} leaves at {n % 24}:05 from platform {n % 9} every day" for n, to in enumerate("Arden Selby York Leeds Hull Ripon Goole Bath".split())]
    towns = ["The town of Arden has 300 people and lies on the north bank of the river Ouse",
             "The town of Selby has 900 people and lies on the south bank of the river Trent"]
    texts = [rows[3].replace("Leeds", "Derby"), "\n".join(rows), *towns]
    assert _left(spark, texts) == texts


def test_a_document_that_is_first_with_a_template_keeps_all_its_lines(spark):
    line = lambda name: f"This page was last changed by {name} and belongs to the archive"
    names = "bob carol dave erin frank grace heidi ivan judy mallory niaj".split()
    texts = ["\n".join(map(line, ["alice", "olivia", "peggy"])), *map(line, names)]
    assert _left(spark, texts) == [texts[0], *[""] * len(names)]


def test_equals_a_plain_search_for_shared_lines(spark):
    dice = random.Random(2)
    pool = [" ".join(dice.choice("abcdefghijklmnopqrstuvwxyz") * 3 for _ in range(dice.randint(1, 12))) for _ in range(60)]
    texts = ["\n".join(dice.choices(pool, k=dice.randint(0, 6))) for _ in range(70)]
    holders = {line: [i for i, t in enumerate(texts) if line in t.split("\n")] for line in pool}

    def stays(i, line):
        words, letters = len(line.split()), len(line.replace(" ", ""))
        need = 100 if letters < 10 else 10 if words < 5 else 2
        return not line or len(holders[line]) < need or holders[line][0] == i

    want = ["\n".join(x for x in t.split("\n") if stays(i, x)) for i, t in enumerate(texts)]
    assert _left(spark, texts) == want != texts


def test_texts_of_many_lines(spark):
    took = []
    for count in (20_000, 80_000):
        text = "\n".join(f"line {i} is in both of the texts" for i in range(count))
        begin = time.monotonic()
        assert _left(spark, [text, f"{text}\nown"]) == [text, "own"]
        took.append(time.monotonic() - begin)
    assert took[1] < 10 * took[0]
