"""Search: which wanted species each catalogue covers, by full and by two-word name.

The master list is matched against the synonym-expanded catalogue names.  Catalogue names are
first reduced to one row per distinct (kind, key) with per-shard flags, a partially aggregated
shuffle whose size is the number of distinct names, and only then joined to the master rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rangekit.functions.names import consonants, deletion_keys, fold, normal_form, short_name, whitespace_flags
from rangekit.operators.matching import catalogue_names, species_lookup
from rangekit.operators.positions import ordinal
from rangekit.session import saved
from rangekit.sources.tables import read_master

LIST_SOURCES = ["primary1", "primary2", "secondary"]


def master_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_master(spark, folder).select("row_pos", "common_name", "sci_name", "species_id")


def named_master(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows with a Latin name, with their short names."""
    return (master_table(spark, folder).where(F.col("sci_name").isNotNull())
            .withColumn("short_name", short_name("sci_name")))


def presence_by_kind(names: DataFrame, kind: str) -> DataFrame:
    """One row per key: 'full' keys are expanded names, 'short' keys their short names.

    The key alone names a row, so the planner drops the join with a kind whose columns a query does not read.
    """
    prim = F.col("source") == "primary"
    keyed = names.withColumn("key", F.col("name") if kind == "full" else short_name("name"))
    return (keyed.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.max(prim).alias("in_primary"),
        F.max(~prim).alias("in_secondary"),
        F.max(prim & (F.col("shard") == 1)).alias("in_shard1"),
        F.max(prim & (F.col("shard") == 2)).alias("in_shard2"),
        F.min(F.when(prim & (F.col("shard") == 1), F.col("row_pos"))).alias("first_shard1"),
        F.min(F.when(prim & (F.col("shard") == 2), F.col("row_pos"))).alias("first_shard2"),
        F.min(F.when(~prim, F.col("row_pos"))).alias("first_secondary"),
    ))


def _attach(master: DataFrame, names: DataFrame, kind: str, column: str) -> DataFrame:
    p = presence_by_kind(names, kind)
    p = p.select(*[F.col(c).alias(f"_{kind}_key" if c == "key" else f"{kind}_{c}") for c in p.columns])
    out = master.join(p, master[column] == p[f"_{kind}_key"], "left").drop(f"_{kind}_key")
    for flag in ["in_primary", "in_secondary", "in_shard1", "in_shard2"]:
        out = out.withColumn(f"{kind}_{flag}", F.coalesce(F.col(f"{kind}_{flag}"), F.lit(False)))
    return out


def match_table(spark: SparkSession, folder: str, named_only: bool = True) -> DataFrame:
    """Master rows with full-name (``full_*``) and short-name (``short_*``) match flags.

    Only named rows unless ``named_only`` is false; an unnamed row matches nothing.
    """
    names = catalogue_names(spark, folder)
    m = (named_master(spark, folder) if named_only
         else master_table(spark, folder).withColumn("short_name", short_name("sci_name")))
    return _attach(_attach(m, names, "full", "sci_name"), names, "short", "short_name")


def coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per named master row: covered by each catalogue by full name and by two-word name."""
    m = match_table(spark, folder)
    return m.select(
        "row_pos", "sci_name", "short_name",
        F.col("full_in_primary").alias("primary_full"),
        F.col("full_in_secondary").alias("secondary_full"),
        F.col("short_in_primary").alias("primary_short"),
        F.col("short_in_secondary").alias("secondary_short"),
        (F.col("full_in_primary") | F.col("full_in_secondary")).alias("covered"))


def coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row of counts over the master list (repeated names count each time)."""
    m = match_table(spark, folder, named_only=False)
    counts = m.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("sci_name").isNotNull()).alias("named"),
        F.count_if(F.col("full_in_primary")).alias("primary_full"),
        F.count_if(F.col("full_in_secondary")).alias("secondary_full"),
        F.count_if(F.col("full_in_primary") | F.col("full_in_secondary")).alias("either_full"),
        F.count_if(F.col("short_in_primary")).alias("primary_short"),
        F.count_if(F.col("short_in_secondary")).alias("secondary_short"),
    )
    return counts.select(
        "rows", "named", "primary_full", "secondary_full", "either_full", "primary_short",
        "secondary_short", (F.col("named") - F.col("either_full")).alias("unmatched"))


def unmatched_species(spark: SparkSession, folder: str) -> DataFrame:
    """Named master rows that no catalogue covers by full name."""
    m = match_table(spark, folder)
    return m.where(~F.col("full_in_primary") & ~F.col("full_in_secondary")).select("row_pos", "sci_name")


def _lists(m: DataFrame, kind: str) -> DataFrame:
    """Long form of the per-shard match lists: (list_source, row_pos, name)."""
    value = "sci_name" if kind == "full" else "short_name"
    entries = F.array(
        F.when(F.col(f"{kind}_in_shard1"), F.lit("primary1")),
        F.when(F.col(f"{kind}_in_shard2"), F.lit("primary2")),
        F.when(F.col(f"{kind}_in_secondary"), F.lit("secondary")))
    return (m.select("row_pos", F.col(value).alias("name"), F.explode(entries).alias("list_source"))
            .where(F.col("list_source").isNotNull()))


def _side_by_side(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Both catalogues' lists beside each other, in as many rows as the master list has; all are numbered in one pass."""
    m = match_table(spark, folder, named_only=False)
    name = F.col("sci_name" if kind == "full" else "short_name")

    def entry(column: str, part: int, value: Column) -> Column:
        return F.struct(F.lit(column).alias("column"), F.lit(part).alias("part"), value.alias("name"))

    entries = F.array(entry("master", 0, F.lit(None).cast("string")), F.when(F.col(f"{kind}_in_shard1"), entry("primary", 1, name)),
                      F.when(F.col(f"{kind}_in_shard2"), entry("primary", 2, name)),
                      F.when(F.col(f"{kind}_in_secondary"), entry("secondary", 1, name)))
    long = m.select("row_pos", F.inline(F.filter(entries, lambda e: e.isNotNull())))
    numbered = ordinal(long, ["part", "row_pos"], ["column"], position="row_pos")
    return numbered.groupBy("pos").agg(F.max(F.when(F.col("column") == "primary", F.col("name"))).alias("primary"),
                                       F.max(F.when(F.col("column") == "secondary", F.col("name"))).alias("secondary"))


def full_name_match_report(spark: SparkSession, folder: str) -> DataFrame:
    """Side-by-side lists of master names matched by full name: primary (shard 1 then 2), secondary."""
    return _side_by_side(spark, folder, "full")


def short_name_match_report(spark: SparkSession, folder: str) -> DataFrame:
    """Side-by-side lists of master short names matched by two-word name."""
    return _side_by_side(spark, folder, "short")


def shard_match_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Long table of full and short matches per (source, shard), numbered in master order.

    The numbering reads its rows twice, so the matches are saved first: the catalogues are searched once.
    """
    lists = [(kind, value, source, shard, f"{kind}_{flag}")
             for kind, value in [("full", "sci_name"), ("short", "short_name")]
             for source, shard, flag in [("primary", 1, "in_shard1"), ("primary", 2, "in_shard2"), ("secondary", 1, "in_secondary")]]
    m = match_table(spark, folder).select("row_pos", "sci_name", "short_name", *[flag for *_, flag in lists]).transform(saved)
    entries = [F.when(F.col(flag), F.struct(F.lit(source).alias("source"), F.lit(shard).alias("shard"), F.lit(kind).alias("kind"), F.col(value).alias("name")))
               for kind, value, source, shard, flag in lists]
    long = m.select("row_pos", F.inline(F.filter(F.array(*entries), lambda e: e.isNotNull())))
    return ordinal(long, ["row_pos"], ["source", "shard", "kind"], position="row_pos").select(
        "source", "shard", "kind", "row_pos", "name", "pos")


def matched_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every equal pair of a named master row and an entry of the concatenated full-name lists.

    This is what a nested loop over the master and the match lists computes; a name repeated
    m times in the master and listed k times yields m*k rows by definition.  It is an equi-join
    on the name, never a cartesian product.
    """
    m = match_table(spark, folder)
    lists = _lists(m, "full").select(F.col("name").alias("_name"), "list_source", F.col("row_pos").alias("list_row"))
    master = m.select("row_pos", "sci_name")
    return master.join(lists, master["sci_name"] == lists["_name"]).select("row_pos", "sci_name", "list_source", "list_row")


def first_match_position(spark: SparkSession, folder: str) -> DataFrame:
    """Per master row: first record position carrying its name in shard 1, shard 2, secondary."""
    presence = presence_by_kind(catalogue_names(spark, folder), "full")
    master = master_table(spark, folder).select("row_pos", "sci_name")
    return master.join(presence, master["sci_name"] == presence["key"], "left").select(
        "row_pos", "sci_name", F.col("first_shard1").alias("shard1_pos"),
        F.col("first_shard2").alias("shard2_pos"), F.col("first_secondary").alias("secondary_pos"))


def secondary_only_species(spark: SparkSession, folder: str) -> DataFrame:
    """Named master rows matched in the secondary layer and in neither primary shard."""
    m = match_table(spark, folder)
    return m.where(F.col("full_in_secondary") & ~F.col("full_in_primary")).select("row_pos", "sci_name")


def expanded_catalogue_names(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (record, expanded name) of both catalogues."""
    return catalogue_names(spark, folder).select("source", "record_id", "variant", "name", "raw_name")


def synonym_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (current, former) name pairs from bracketed synonyms, with record counts."""
    names = catalogue_names(spark, folder)
    pairs = (names.groupBy("source", "record_id")
             .agg(F.max(F.when(F.col("variant") == 1, F.col("name"))).alias("current_name"),
                  F.max(F.when(F.col("variant") == 2, F.col("name"))).alias("former_name"))
             .where(F.col("former_name").isNotNull()))
    return pairs.groupBy("source", "current_name", "former_name").agg(F.count(F.lit(1)).alias("records"))


def cross_catalogue_species(spark: SparkSession, folder: str) -> DataFrame:
    """Per matched master name: master rows and records holding it in each catalogue."""
    master = master_table(spark, folder).where(F.col("sci_name").isNotNull())
    wanted = master.groupBy("sci_name").agg(F.count(F.lit(1)).alias("master_rows"))
    names = catalogue_names(spark, folder).where(F.col("name").isNotNull())
    # Filter to wanted names before counting: the semi-join shrinks the shuffle to matches only.
    hits = (names.join(wanted.select(F.col("sci_name").alias("name")), "name", "left_semi")
            .select("name", "source", "record_id").distinct())
    counts = hits.groupBy("name").agg(
        F.count_if(F.col("source") == "primary").alias("primary_records"),
        F.count_if(F.col("source") == "secondary").alias("secondary_records"))
    return (wanted.join(counts, wanted["sci_name"] == counts["name"]).select(
        "sci_name", "master_rows", "primary_records", "secondary_records",
        ((F.col("primary_records") > 0) & (F.col("secondary_records") > 0)).alias("in_both")))


def synonym_only_matches(spark: SparkSession, folder: str) -> DataFrame:
    """(master row, source) pairs matched only through a bracketed former name."""
    names = catalogue_names(spark, folder).where(F.col("name").isNotNull())
    expanded = names.groupBy("source", "name").agg(
        F.min(F.when(F.col("raw_name") != F.col("name"), F.col("raw_name"))).alias("raw_via"),
        F.max(F.col("raw_name") == F.col("name")).alias("_raw_equal"))
    raw = names.select("source", F.col("raw_name").alias("name")).distinct().withColumn("_is_raw", F.lit(True))
    per_source = (expanded.join(raw, ["source", "name"], "left")
                  .where(F.col("_is_raw").isNull()).select("source", "name", "raw_via"))
    master = master_table(spark, folder).where(F.col("sci_name").isNotNull()).select("row_pos", "sci_name")
    return master.join(per_source, master["sci_name"] == per_source["name"]).select(
        "row_pos", "source", "sci_name", F.col("raw_via").alias("raw_name"))


def load_master_list(spark: SparkSession, folder: str) -> DataFrame:
    """The master list typed, in sheet order, with short names and the rank among repeats."""
    master = master_table(spark, folder)
    named = master.where(F.col("sci_name").isNotNull()).select("row_pos", "sci_name")
    ranks = ordinal(named, ["row_pos"], ["sci_name"], "dup_rank", "row_pos").select(
        "row_pos", F.col("dup_rank").cast("int").alias("dup_rank"))
    return master.join(ranks, "row_pos", "left").select(
        "row_pos", "common_name", "sci_name", "species_id",
        F.col("sci_name").isNotNull().alias("named"), short_name("sci_name").alias("short_name"), "dup_rank")


def species_id_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct master name: first sheet position, its ID, the number of rows and all IDs."""
    return species_lookup(master_table(spark, folder))


def duplicate_master_names(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows naming the same species after whitespace collapsing, trimming and case folding."""
    master = master_table(spark, folder).withColumn("name_key", normal_form("sci_name"))
    return (master.where(F.col("name_key").isNotNull()).groupBy("name_key").agg(
        F.array_sort(F.collect_list("row_pos")).alias("rows"),
        F.array_sort(F.collect_set("sci_name")).alias("variants"),
        F.array_sort(F.collect_set("species_id")).alias("ids"))
        .where(F.size("rows") >= 2))


def master_name_hygiene(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows whose Latin name is likely to miss an exact match, with sorted flags."""
    master = master_table(spark, folder)
    counts = (master.where(F.col("sci_name").isNotNull()).groupBy("sci_name")
              .agg(F.count(F.lit(1)).alias("_n")))
    m = master.join(counts, "sci_name", "left")
    s = F.col("sci_name")
    tokens = F.split(F.trim(F.regexp_replace(s, r"(?U)\s+", " ")), " ")
    first = F.element_at(tokens, 1)
    later = F.array_join(F.slice(tokens, 2, 1 << 20), " ")
    no_name = s.isNull() | ~s.rlike(r"(?U)\S")
    ws = whitespace_flags(s)
    flags = F.array(
        F.when(no_name, F.lit("no_name")),
        F.when(ws["outer_space"], F.lit("outer_space")),
        F.when(ws["odd_space"], F.lit("odd_space")),
        F.when(~no_name & (F.size(tokens) == 1), F.lit("one_word")),
        F.when(~no_name & (F.size(tokens) >= 3), F.lit("three_words")),
        F.when(~no_name & (~first.rlike(r"^\p{Lu}") | F.substring(first, 2, 1 << 20).rlike(r"\p{Lu}")),
               F.lit("genus_case")),
        F.when(~no_name & later.rlike(r"\p{Lu}"), F.lit("epithet_case")),
        F.when(F.col("_n") >= 2, F.lit("repeated")),
    )
    out = m.select("row_pos", "sci_name", F.array_sort(F.filter(flags, lambda f: f.isNotNull())).alias("flags"))
    return out.where(F.size("flags") > 0)


def shared_short_names(spark: SparkSession, folder: str) -> DataFrame:
    """Short names shared by two or more distinct master Latin names."""
    m = named_master(spark, folder).where(F.col("short_name").isNotNull())
    return (m.groupBy("short_name").agg(
        F.array_sort(F.collect_set("sci_name")).alias("names"),
        F.count(F.lit(1)).alias("rows"),
        F.min("row_pos").alias("first_row"))
        .where(F.size("names") >= 2))


def near_miss_names(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched master names that match a catalogue once whitespace and case are normalised."""
    m = match_table(spark, folder)
    missed = (m.where(~F.col("full_in_primary") & ~F.col("full_in_secondary"))
              .select("row_pos", "sci_name", normal_form("sci_name").alias("_norm"))
              .where(F.col("_norm").isNotNull()))
    names = (catalogue_names(spark, folder).where(F.col("name").isNotNull())
             .select("source", "name").distinct()
             .withColumn("_norm", normal_form("name")))
    wanted = missed.select("_norm").distinct()
    cands = (names.join(wanted, "_norm", "left_semi").groupBy("_norm", "source")
             .agg(F.array_sort(F.collect_set("name")).alias("candidates")))
    return missed.join(cands, "_norm").select("row_pos", "source", "sci_name", "candidates")


def short_only_matches(spark: SparkSession, folder: str) -> DataFrame:
    """(master row, source) pairs matched by two-word name but not by full name."""
    m = match_table(spark, folder)
    rows = m.select(
        "row_pos", "sci_name", "short_name",
        F.explode(F.array(
            F.when(F.col("short_in_primary") & ~F.col("full_in_primary"), F.lit("primary")),
            F.when(F.col("short_in_secondary") & ~F.col("full_in_secondary"), F.lit("secondary")))).alias("source"))
    rows = rows.where(F.col("source").isNotNull())
    names = catalogue_names(spark, folder).where(F.col("name").isNotNull())
    keyed = names.select("source", "name", short_name("name").alias("_short")).where(F.col("_short").isNotNull())
    wanted = rows.select(F.col("short_name").alias("_short")).distinct()
    cands = (keyed.join(wanted, "_short", "left_semi").groupBy("source", "_short")
             .agg(F.array_sort(F.collect_set("name")).alias("candidates")))
    return rows.join(cands, (rows["source"] == cands["source"]) & (rows["short_name"] == cands["_short"])).select(
        "row_pos", rows["source"], "sci_name", "short_name", "candidates")


SUGGESTION_DISTANCE = 2


def name_match_suggestions(spark: SparkSession, folder: str, max_distance: int = SUGGESTION_DISTANCE) -> DataFrame:
    """Catalogue names within ``max_distance`` edits of each unmatched master name.

    Both sides are compared in folded form (trimmed, lower case).  Candidate pairs come from an
    equi-join on deletion keys, so only pairs that can be close are ever formed; Spark's
    ``levenshtein`` then gives the exact distance.  Names equal after folding (distance 0) are
    the business of ``near_miss_names`` and are left out here.

    The keys of a text grow with the square of its length, so they are made from the consonants of
    a name, about half of it, and once for all names that share them.  Keys and consonants travel as
    hashes, and the join is merged: its tables look small to the planner, which would broadcast one
    of them through the driver.
    """
    missed = unmatched_species(spark, folder).withColumn("_fold", fold("sci_name")).withColumn("_fhash", F.xxhash64(consonants("_fold")))
    names = (catalogue_names(spark, folder).where(F.col("name").isNotNull())
             .groupBy("name").agg(F.array_sort(F.collect_set("source")).alias("sources"))
             .withColumn("_cfold", fold("name")).withColumn("_chash", F.xxhash64(consonants("_cfold"))))

    def keys(rows: DataFrame, text: str, text_hash: str) -> DataFrame:
        hashes = F.transform(deletion_keys("_text", max_distance), lambda key: F.xxhash64(key))
        return rows.select(consonants(text).alias("_text")).distinct().select(F.xxhash64("_text").alias(text_hash), F.explode(hashes).alias("_key"))

    close = (keys(missed, "_fold", "_fhash").join(keys(names, "_cfold", "_chash").hint("merge"), "_key")
             .select("_fhash", "_chash").distinct())
    out = (missed.join(close, "_fhash").join(names, "_chash")
           .withColumn("distance", F.levenshtein("_fold", "_cfold", max_distance))
           .where((F.col("distance") >= 1) & (F.col("distance") <= max_distance))
           .select("row_pos", "sci_name", F.col("name").alias("suggestion"),
                   F.col("distance").cast("int").alias("distance"), "sources"))
    by_row = Window.partitionBy("row_pos").orderBy("distance", "suggestion")
    return out.withColumn("rank", F.dense_rank().over(by_row).cast("int"))


def site_range_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per site of the wanted list: its species, how many each catalogue covers, and the names that neither has.

    A species occurs at a site, a position in ``site_tallies``, if any of its rows has a tally above zero there.
    """
    tallies = read_master(spark, folder).where(F.col("sci_name").isNotNull()).select("sci_name", F.posexplode("site_tallies").alias("site", "tally"))
    present = tallies.where(F.col("tally") > 0).select((F.col("site") + 1).alias("site"), "sci_name").distinct()
    names = catalogue_names(spark, folder).where(F.col("name").isNotNull())
    covered = names.groupBy(F.col("name").alias("sci_name")).agg(F.max(F.col("source") == "primary").alias("in_primary"))
    return present.join(covered, "sci_name", "left").groupBy("site").agg(
        F.count(F.lit(1)).alias("species"), F.count_if("in_primary").alias("primary"), F.count_if(~F.col("in_primary")).alias("secondary_only"),
        F.sort_array(F.collect_list(F.when(F.col("in_primary").isNull(), F.col("sci_name")))).alias("missing"))
