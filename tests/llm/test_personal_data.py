"""Personal data in texts.  All addresses and numbers are made up for the tests."""

import random
import time
from collections import Counter

import expected
import pytest
from conftest import DOCUMENTS

from quarry.llm import personal_data, queries


def card(rng):
    digits = "".join(rng.choices("0123456789", k=15))
    return next(digits + c for c in "0123456789" if personal_data.passes_luhn(digits + c))


def written(rng):
    n = rng.randint
    return [
        f"{rng.choice(['jo', 'a.b', 'x_1'])}@mail{n(1, 9)}.example.com", f"{n(1, 255)}.{n(0, 255)}.{n(0, 255)}.{n(1, 255)}",
        card(rng), f"+{n(1, 99)} ({n(100, 999)}) 555-{n(1000, 9999)}",
    ]


def test_rules_find_what_the_patterns_do():
    rng = random.Random(11)
    pieces = ["1", "22", "255", "256", "007", ".", ".", "-", " ", "+", "(", ")", "@", "@", "a", "b.c", "_", "%", "é", "文", "\n", "4111111111111111", "x@y.z"]
    for _ in range(20000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 25)))
        assert [(personal_data.KINDS[k], a, b) for a, k, b in personal_data.rule_spans(text)] == expected.personal_data(text), text


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "@", "+1 ", "1 ", "1, ", "(", " at ", "a.b@c.", "[at]", "1_"])
def test_long_texts_take_linear_time(unit):
    text = unit * (300_000 // len(unit)) + "x"
    start = time.process_time()
    personal_data.rule_spans(text)
    for _ in personal_data.proposals(text):
        pass
    assert time.process_time() - start < 10


def test_spans_of_documents(spark, folder, prose):
    rng = random.Random(4)
    texts = [f"{prose(20)} {rng.choice(written(rng))} {prose(20)}" for _ in range(300)] + [prose(30) for _ in range(100)]
    texts += [None, "", "é文 jo@example.org,", "jo@example.org 1.2.3.4 +49 (30) 12345678 1.2.3.400", prose(40000) + " jo@example.org"]
    path = folder(documents=([(i, t, None, None, None) for i, t in enumerate(texts)], DOCUMENTS))
    found = {r.doc_id: r for r in queries.personal_data_spans(spark, path).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        want = expected.personal_data(text)
        listed = [f"{kind}:{start}:{end}" for kind, start, end in want]
        kinds = Counter(kind for kind, _, _ in want)
        assert [found[i][f"n_{kind}"] for kind in personal_data.KINDS] == [kinds[kind] for kind in personal_data.KINDS]
        assert found[i].base_sha256 == expected.sha(",".join(listed))
        assert set(listed) <= set(found[i].spans.split(","))


def test_loosely_written_data_is_found_and_numbers_are_left_alone(spark, prose):
    rng = random.Random(9)
    docs = spark.createDataFrame([(f"{prose(15)} {x} {prose(15)}",) for _ in range(150) for x in written(rng)], "text string")
    model = personal_data.train(docs)
    private = ["jo.b [at] example.com", "(826) 555-4081", "826.555.4081", card(rng)[:4] + "/".join(["", "x"])]
    private[3] = (lambda c: f"{c[:4]}.{c[4:8]}.{c[8:12]}.{c[12:]}")(card(rng))
    for body in private:
        before = prose(8) + " "
        spans = model.find([f"{before}{body} {prose(8)}"])[0]
        assert [(s["start"], s["end"]) for s in spans] == [(len(before), len(before) + len(body))], body
    harmless = ["on 2021-03-04 10:22:11", "it cost 1,250,000.00", "pages 12-15, 17-19, 20-22", "look at home.There", "7536784127813051", prose(50)]
    assert [model.find([f"{prose(8)} {body} {prose(8)}"])[0] for body in harmless] == [[]] * len(harmless)


def test_redacted_text_and_other_columns(spark):
    rows = spark.createDataFrame([(1, "call +49 (30) 12345678 or jo@example.org", "kept"), (2, None, None)], "personal int, body string, spans string")
    found = personal_data.find_personal_data(rows, rows.columns, "body", redact=True)
    assert found.columns == ["body", "spans", "personal", "redacted"]
    assert {r.redacted for r in found.collect()} == {"call <phone> or <email>", ""}
    assert personal_data.find_personal_data(rows.limit(0), ["spans"], "body").collect() == []


def test_overlapping_spans_are_redacted_as_a_whole():
    text = "+4111111111111111"
    found = [{"start": 0, "end": 14, "kind": "phone"}, {"start": 1, "end": 17, "kind": "card"}]
    assert personal_data.redacted(text + "!", found) == "<phone>!"
