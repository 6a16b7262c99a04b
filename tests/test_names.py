"""Name expressions on hand-built rows, odd ones included."""

from __future__ import annotations

from rangekit.functions import names


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r.o for r in df.select(expr("v").alias("o")).collect()]


def test_expand_synonyms(spark):
    got = _one(spark, lambda c: names.expand_synonyms(c), [
        "Genus (=Old) epithet", "Genus epithet (=old)", "Plain name", None, "A (=B) c d", "A (=) c", "A (=A) b"])
    flat = [[(v.variant, v.name) for v in row] for row in got]
    assert flat == [
        [(1, "Genus epithet"), (2, "Old epithet")],
        [(1, "Genus (=old)"), (2, "old (=old)")],
        [(1, "Plain name")],
        [(1, None)],
        [(1, "A d"), (2, "B d")],
        [(1, "A (=) c")],
        [(1, "A b"), (2, "A b")],
    ]


def test_short_name(spark):
    assert _one(spark, names.short_name, [
        "Corvalis hesperina", "Corvalis hesperina major", "Genus", " Corvalis hesperina", "Corvalis hesperina x",
        "Corvalis  hesperina", None]) == [
        "Corvalis hesperina", "Corvalis hesperina", None, None, "Corvalis hesperina", "Corvalis  hesperina", None]


def test_title_case_and_slug(spark):
    values = ["canyon sparrow", "spotted owl of the north", "DPS of gray wolf", "McKay's bunting",
              "red-legged frog", "the owl", "piñon jay (eastern)", "dubois’ turtle"]
    assert _one(spark, names.title_case, values) == [
        "Canyon Sparrow", "Spotted Owl of the North", "DPS of Gray Wolf", "McKay's Bunting",
        "Red-Legged Frog", "The Owl", "Piñon Jay (Eastern)", "Dubois’ Turtle"]
    assert _one(spark, names.file_slug, values)[3] == "McKaysBunting"
    assert _one(spark, names.file_slug, values)[7] == "Dubois’Turtle"


def test_display_name_and_extension(spark):
    df = spark.createDataFrame([("No common name", "A b"), (None, "C d"), ("owl", "E f")], "c string, s string")
    assert [r.o for r in df.select(names.display_name("c", "s").alias("o")).collect()] == ["A b", "C d", "owl"]
    assert _one(spark, names.strip_extension, ["x.shp", "x.SHP", "x.shp.xml", ".shp"]) == ["x", None, None, ""]
