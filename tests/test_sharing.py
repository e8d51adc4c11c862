from __future__ import annotations

import hashlib
import hmac

import pytest
import regex
from pyspark.sql import functions as F

from quarry.plans import sharing as s
from quarry.session import read_table

SCHEMA = "listing_id string, id string, date string, reviewer_id string, reviewer_name string, comments string"


def masked(text, name):
    """Plain version: go through the words one by one."""
    words = {w.lower() for w in regex.findall(r"[\p{L}\p{Nd}_]+", name or "")}
    if text is None:
        return None
    return regex.sub(r"[\p{L}\p{Nd}_]+", lambda m: "[guest]" if m[0].lower() in words else m[0], text)


def test_names_are_replaced_as_whole_literal_words(spark):
    # Invented reviewers and comments.
    cases = [
        ("Ann", "Ann and ANN's friend Anna, signed ann.\nAnn_1 Ann", "[guest] and [guest]'s friend Anna, signed [guest].\nAnn_1 [guest]"),
        ("Jo (J.*) $1 \\E", "J loves JJ.* and 1 $1 \\E E", "[guest] loves JJ.* and [guest] $[guest] \\[guest] [guest]"),
        ("Ann Anna", "Anna Ann Annabel", "[guest] [guest] Annabel"),
        ("Élodie Иван 李", "élodie, ИВАН и 李 李明", "[guest], [guest] и [guest] 李明"),
        ("...", "a ... b", "a ... b"), ("", "x", "x"), (None, "x", "x"), ("Bo", None, None), ("Bo", "", ""),
    ]
    rows = spark.createDataFrame([("1", str(i), "d", "7", name, text) for i, (name, text, _) in enumerate(cases)], SCHEMA)
    got = {int(r.id): r.comments for r in s.pseudonymise_reviews(rows, "key").collect()}
    assert got == {i: want for i, (_, _, want) in enumerate(cases)}
    assert got == {i: masked(text, name) for i, (name, text, _) in enumerate(cases)}


def test_pseudonyms_depend_on_the_secret_alone(spark, sf_dir):
    reviews = read_table(spark, sf_dir, "reviews")
    shared = reviews.select("reviewer_id", s.pseudonym(F.col("reviewer_id"), "one").alias("guest"))
    assert shared.where("reviewer_id is null and guest is not null or reviewer_id is not null and guest is null").isEmpty()
    pairs = shared.where("guest is not null").distinct().collect()
    assert len({p.guest for p in pairs}) == len({p.reviewer_id for p in pairs}) == len(pairs)
    for pair in pairs[:50]:
        assert pair.guest == hmac.new(b"one", pair.reviewer_id.encode(), hashlib.sha256).hexdigest()
    other = {r[0] for r in reviews.select(s.pseudonym(F.col("reviewer_id"), "two")).distinct().collect()}
    assert not other & {p.guest for p in pairs}
    with pytest.raises(ValueError):
        s.pseudonym(F.col("reviewer_id"), "")


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_shared_table_keeps_every_row(spark, request, folder):
    root = request.getfixturevalue(folder)
    spark.conf.set(s.SECRET_SETTING, "a secret made up for this test")
    try:
        shared = s.pseudonymise_reviews_job(spark, root)
        again = s.pseudonymise_reviews_job(spark, root)
    finally:
        spark.conf.unset(s.SECRET_SETTING)
    assert shared.columns == ["listing_id", "id", "date", "guest", "comments"]
    assert shared.exceptAll(again).isEmpty() and again.exceptAll(shared).isEmpty()
    key = lambda row: tuple(str(v) for v in row)
    want = sorted((key((r.listing_id, r.id, r.date, masked(r.comments, r.reviewer_name)))
                   for r in read_table(spark, root, "reviews").collect()))
    assert sorted(key((r.listing_id, r.id, r.date, r.comments)) for r in shared.collect()) == want


def test_the_plan_does_not_show_the_secret(spark, capsys):
    rows = spark.createDataFrame([("1", "1", "d", "7", "Bo", "Bo")], SCHEMA)
    s.pseudonymise_reviews(rows, "hush-hush").explain("extended")
    assert "hush" not in capsys.readouterr().out
