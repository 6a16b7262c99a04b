"""DuckDB reference SQL for jobs whose result plain SQL can state, used to test the Spark jobs.

Each constant runs over views named after the input tables (``species_master``,
``range_primary``, ``range_secondary``, ``done_listing``) and returns the job's columns.
"""

# Unicode White_Space characters, as an RE2 character-class body.
_WS = r"\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_SYN = r"\(=([^)]+)\)"


def _short(col: str) -> str:
    return f"nullif(regexp_extract({col}, '^([^{_WS}]+[{_WS}]+[^{_WS}]+)', 1), '')"


# Expanded catalogue names: (source, shard, record_id, row_pos, raw, name).
EXPANDED_NAMES_CTE = f"""
cat AS (
  SELECT 'primary' AS source, shard, feature_id AS record_id, row_pos, sci_name AS raw FROM range_primary
  UNION ALL
  SELECT DISTINCT 'secondary', 1, object_id, row_pos, Scientific_Name FROM range_secondary
), exp AS (
  SELECT source, shard, record_id, row_pos, raw,
         CASE WHEN regexp_matches(raw, '{_SYN}')
              THEN split_part(raw, ' ', 1) || ' ' || regexp_extract(raw, '([^ ]*)$', 1) ELSE raw END AS name
  FROM cat
  UNION ALL
  SELECT source, shard, record_id, row_pos, raw,
         regexp_extract(raw, '{_SYN}', 1) || ' ' || regexp_extract(raw, '([^ ]*)$', 1)
  FROM cat WHERE regexp_matches(raw, '{_SYN}')
), full_idx AS (
  SELECT name, bool_or(source = 'primary') AS p, bool_or(source = 'secondary') AS s
  FROM exp WHERE name IS NOT NULL GROUP BY name
), short_idx AS (
  SELECT short, bool_or(source = 'primary') AS p, bool_or(source = 'secondary') AS s
  FROM (SELECT source, {_short('name')} AS short FROM exp) t WHERE short IS NOT NULL GROUP BY short
), m AS (
  SELECT row_pos, sci_name, {_short('sci_name')} AS short_name FROM species_master WHERE sci_name IS NOT NULL
), flags AS (
  SELECT m.row_pos, m.sci_name, m.short_name,
         coalesce(f.p, false) AS primary_full, coalesce(f.s, false) AS secondary_full,
         coalesce(sh.p, false) AS primary_short, coalesce(sh.s, false) AS secondary_short
  FROM m LEFT JOIN full_idx f ON f.name = m.sci_name LEFT JOIN short_idx sh ON sh.short = m.short_name
)"""

COVERAGE_REPORT_SQL = f"""WITH {EXPANDED_NAMES_CTE}
SELECT row_pos, sci_name, short_name, primary_full, secondary_full, primary_short, secondary_short,
       primary_full OR secondary_full AS covered
FROM flags"""

COVERAGE_SUMMARY_SQL = f"""WITH {EXPANDED_NAMES_CTE}
SELECT (SELECT count(*) FROM species_master) AS rows, count(*) AS named,
       count(*) FILTER (WHERE primary_full) AS primary_full,
       count(*) FILTER (WHERE secondary_full) AS secondary_full,
       count(*) FILTER (WHERE primary_full OR secondary_full) AS either_full,
       count(*) FILTER (WHERE primary_short) AS primary_short,
       count(*) FILTER (WHERE secondary_short) AS secondary_short,
       count(*) FILTER (WHERE NOT (primary_full OR secondary_full)) AS unmatched
FROM flags"""

UNMATCHED_SPECIES_SQL = f"""WITH {EXPANDED_NAMES_CTE}
SELECT row_pos, sci_name FROM flags WHERE NOT primary_full AND NOT secondary_full"""

SECONDARY_ONLY_SPECIES_SQL = f"""WITH {EXPANDED_NAMES_CTE}
SELECT row_pos, sci_name FROM flags WHERE secondary_full AND NOT primary_full"""

FIRST_MATCH_POSITION_SQL = f"""WITH {EXPANDED_NAMES_CTE}, pos AS (
  SELECT name, min(row_pos) FILTER (WHERE source = 'primary' AND shard = 1) AS shard1_pos,
         min(row_pos) FILTER (WHERE source = 'primary' AND shard = 2) AS shard2_pos,
         min(row_pos) FILTER (WHERE source = 'secondary') AS secondary_pos
  FROM exp WHERE name IS NOT NULL GROUP BY name)
SELECT s.row_pos, s.sci_name, p.shard1_pos, p.shard2_pos, p.secondary_pos
FROM species_master s LEFT JOIN pos p ON p.name = s.sci_name"""

SPECIES_ID_LOOKUP_SQL = """
SELECT sci_name, min(row_pos) AS master_row, first(species_id ORDER BY row_pos) AS species_id, count(*) AS rows,
       coalesce(list_sort(list_distinct(list(species_id) FILTER (WHERE species_id IS NOT NULL))), []) AS ids
FROM species_master WHERE sci_name IS NOT NULL GROUP BY sci_name"""

CRS_AUDIT_SQL = """
SELECT shard, crs, count(*) AS features, coalesce(crs = 'EPSG:4326', false) AS expected
FROM range_primary GROUP BY shard, crs"""

LOAD_PRIMARY_CATALOGUE_SQL = f"""
SELECT feature_id, shard, row_pos, reason IS NULL AS accepted, reason FROM (
  SELECT feature_id, shard, row_pos,
         CASE WHEN sci_name IS NULL OR NOT regexp_matches(sci_name, '[^{_WS}]') THEN 'no_name'
              WHEN geometry IS NULL THEN 'no_geometry'
              WHEN crs IS NULL OR crs <> 'EPSG:4326' THEN 'bad_crs' END AS reason
  FROM range_primary) t"""

LOAD_SECONDARY_LAYER_SQL = """
SELECT object_id, any_value(row_pos) AS row_pos, any_value(Scientific_Name) AS Scientific_Name,
       any_value(Common_Name) AS Common_Name, count(*) AS copies
FROM range_secondary GROUP BY object_id"""

DONE_SLUGS_SQL = """
SELECT substr(name, 1, length(name) - 4) AS stem, max(length) AS shp_bytes, max(modified_at) AS modified_at
FROM (SELECT substr(path, length('file:/data/ranges/exported/') + 1) AS name, length, modified_at
      FROM done_listing WHERE starts_with(path, 'file:/data/ranges/exported/')) t
WHERE name NOT LIKE '%/%' AND name <> '' AND ends_with(name, '.shp') GROUP BY 1"""

LATE_EDITED_FEATURES_SQL = """
SELECT feature_id, shard, row_pos, edited_at, high_mark,
       CAST(floor((epoch_us(high_mark) - epoch_us(edited_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM (SELECT *, max(edited_at) OVER (PARTITION BY shard ORDER BY row_pos
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
      FROM range_primary) t
WHERE edited_at IS NOT NULL AND edited_at < high_mark"""

# Records of both catalogues with geometry (replayed secondary rows once) and their distinct
# expanded names: recs(source, shard, record_id, row_pos, raw, geometry), names(source, record_id, variant, name).
RECORDS_CTE = f"""
recs AS (
  SELECT 'primary' AS source, shard, feature_id AS record_id, row_pos, sci_name AS raw, geometry FROM range_primary
  UNION ALL
  SELECT 'secondary', 1, object_id, any_value(row_pos), any_value(Scientific_Name), any_value(geometry)
  FROM range_secondary GROUP BY object_id
), variants AS (
  SELECT source, record_id, 1 AS variant, raw,
         CASE WHEN regexp_matches(raw, '{_SYN}')
              THEN split_part(raw, ' ', 1) || ' ' || regexp_extract(raw, '([^ ]*)$', 1) ELSE raw END AS name
  FROM recs
  UNION ALL
  SELECT source, record_id, 2, raw, regexp_extract(raw, '{_SYN}', 1) || ' ' || regexp_extract(raw, '([^ ]*)$', 1)
  FROM recs WHERE regexp_matches(raw, '{_SYN}')
), names AS (
  SELECT DISTINCT source, record_id, name FROM variants WHERE name IS NOT NULL
), pts AS (
  SELECT source, record_id, raw, geometry,
         list_transform(flatten(flatten(coalesce(geometry, []))), lambda p: p.x) AS xs,
         list_transform(flatten(flatten(coalesce(geometry, []))), lambda p: p.y) AS ys
  FROM recs
)"""

EXPANDED_CATALOGUE_NAMES_SQL = f"""WITH {RECORDS_CTE}
SELECT source, record_id, variant, name, raw AS raw_name FROM variants"""

SYNONYM_PAIRS_SQL = f"""WITH {RECORDS_CTE}
SELECT a.source, a.name AS current_name, b.name AS former_name, count(*) AS records
FROM variants a JOIN variants b ON a.source = b.source AND a.record_id = b.record_id AND a.variant = 1 AND b.variant = 2
GROUP BY 1, 2, 3"""

CROSS_CATALOGUE_SPECIES_SQL = f"""WITH {RECORDS_CTE}, m AS (
  SELECT sci_name, count(*) AS master_rows FROM species_master WHERE sci_name IS NOT NULL GROUP BY sci_name
), c AS (
  SELECT name, count(*) FILTER (WHERE source = 'primary') AS p, count(*) FILTER (WHERE source = 'secondary') AS s
  FROM names GROUP BY name
)
SELECT m.sci_name, m.master_rows, c.p AS primary_records, c.s AS secondary_records, c.p > 0 AND c.s > 0 AS in_both
FROM m JOIN c ON c.name = m.sci_name"""

CATALOGUE_SPECIES_LIST_SQL = f"""WITH {RECORDS_CTE}, per AS (
  SELECT source, raw AS sci_name,
         arg_min(shard, (shard, row_pos)) AS first_shard, arg_min(row_pos, (shard, row_pos)) AS first_row,
         count(*) AS records, count(*) FILTER (WHERE len(geometry) = 0) AS empty,
         count(*) FILTER (WHERE geometry IS NULL) AS missing
  FROM recs WHERE raw IS NOT NULL GROUP BY source, raw
)
SELECT source, sci_name, first_shard, first_row,
       row_number() OVER (PARTITION BY source ORDER BY first_shard, first_row) AS "order", records, empty, missing
FROM per"""

TOP_SPECIES_BY_PIECES_SQL = f"""WITH {RECORDS_CTE}, tot AS (
  SELECT source, count(*) AS n FROM recs GROUP BY source
), per AS (
  SELECT source, raw AS sci_name, count(*) AS records, sum(len(xs)) AS vertices FROM pts
  WHERE raw IS NOT NULL GROUP BY source, raw
), ranked AS (
  SELECT per.*, row_number() OVER (PARTITION BY source ORDER BY records DESC, sci_name) AS rank FROM per
)
SELECT r.source, r.rank, r.sci_name, r.records, r.records / t.n AS share, r.vertices
FROM ranked r JOIN tot t USING (source) WHERE r.rank <= 10"""

LAYER_EXTENT_SQL = f"""WITH {RECORDS_CTE}
SELECT source, count(*) AS records, count(*) FILTER (WHERE len(geometry) = 0) AS empty,
       count(*) FILTER (WHERE geometry IS NULL) AS missing,
       min(list_min(xs)) AS xmin, min(list_min(ys)) AS ymin, max(list_max(xs)) AS xmax, max(list_max(ys)) AS ymax
FROM pts GROUP BY source"""

SPECIES_EXTENT_SQL = f"""WITH {RECORDS_CTE}
SELECT n.source, n.name AS sci_name,
       min(list_min(xs)) AS xmin, min(list_min(ys)) AS ymin, max(list_max(xs)) AS xmax, max(list_max(ys)) AS ymax
FROM names n JOIN pts p USING (source, record_id) GROUP BY n.source, n.name"""

EMPTY_GEOMETRY_SPECIES_SQL = f"""WITH {RECORDS_CTE}
SELECT n.source, n.name AS sci_name, count(*) AS records, count(*) FILTER (WHERE p.geometry IS NULL) AS missing
FROM names n JOIN pts p USING (source, record_id) GROUP BY n.source, n.name
HAVING count(*) FILTER (WHERE len(p.geometry) > 0) = 0"""

# Records with their common names (replayed secondary rows once).
COMMON_CTE = """
crec AS (
  SELECT 'primary' AS source, feature_id AS record_id, sci_name AS raw, common_name FROM range_primary
  UNION ALL
  SELECT 'secondary', object_id, any_value(Scientific_Name), any_value(Common_Name) FROM range_secondary GROUP BY object_id
)"""


def _fold(col: str) -> str:
    return f"lower(trim(regexp_replace({col}, '[{_WS}]+', ' ', 'g')))"


REPEATED_COMMON_NAMES_SQL = f"""WITH {COMMON_CTE}
SELECT source, common_name, count(*) AS records, count(DISTINCT raw) AS species,
       coalesce(list_sort(list_distinct(list(raw) FILTER (WHERE raw IS NOT NULL))), []) AS names
FROM crec GROUP BY source, common_name HAVING count(*) >= 2"""

COMMON_NAME_CONFLICTS_SQL = f"""WITH {COMMON_CTE}
SELECT source, raw AS sci_name,
       list_sort(list_distinct(list(common_name) FILTER (WHERE common_name IS NOT NULL))) AS variants,
       count(DISTINCT {_fold('common_name')}) AS folded, bool_or(common_name IS NULL) AS has_null
FROM crec WHERE raw IS NOT NULL GROUP BY source, raw HAVING count(DISTINCT common_name) >= 2"""

SHARED_SHORT_NAMES_SQL = f"""
SELECT short_name, list_sort(list_distinct(list(sci_name))) AS names, count(*) AS rows, min(row_pos) AS first_row
FROM (SELECT row_pos, sci_name, {_short('sci_name')} AS short_name FROM species_master WHERE sci_name IS NOT NULL) t
WHERE short_name IS NOT NULL GROUP BY short_name HAVING count(DISTINCT sci_name) >= 2"""

DUPLICATE_MASTER_NAMES_SQL = f"""
SELECT name_key, list_sort(list(row_pos)) AS rows, list_sort(list_distinct(list(sci_name))) AS variants,
       coalesce(list_sort(list_distinct(list(species_id) FILTER (WHERE species_id IS NOT NULL))), []) AS ids
FROM (SELECT row_pos, sci_name, species_id, nullif({_fold('sci_name')}, '') AS name_key FROM species_master) t
WHERE name_key IS NOT NULL GROUP BY name_key HAVING count(*) >= 2"""

MATCHED_PAIRS_SQL = f"""WITH {EXPANDED_NAMES_CTE}, keys AS (
  SELECT DISTINCT CASE WHEN source = 'primary' THEN 'primary' || shard ELSE 'secondary' END AS list_source, name
  FROM exp WHERE name IS NOT NULL
), lists AS (
  SELECT k.list_source, s.row_pos AS list_row, s.sci_name FROM species_master s JOIN keys k ON k.name = s.sci_name
)
SELECT s.row_pos, s.sci_name, l.list_source, l.list_row FROM species_master s JOIN lists l ON l.sci_name = s.sci_name"""

INCOMPLETE_EXPORTS_SQL = r"""
WITH f AS (
  SELECT substr(path, length('file:/data/ranges/exported/') + 1) AS name, length FROM done_listing
  WHERE starts_with(path, 'file:/data/ranges/exported/')
), g AS (
  SELECT length, regexp_extract(name, '^(.*)\.[^.]*$', 1) AS stem, regexp_extract(name, '\.([^.]*)$', 1) AS ext
  FROM f WHERE name NOT LIKE '%/%' AND name LIKE '%.%'
)
SELECT stem, list_sort(list_distinct(list(ext))) AS present, sum(length) AS bytes FROM g GROUP BY stem
HAVING bool_or(ext IN ('shx', 'dbf', 'prj', 'cpg')) AND NOT bool_or(ext = 'shp')"""

SYNONYM_ONLY_MATCHES_SQL = f"""WITH {EXPANDED_NAMES_CTE}, e AS (
  SELECT source, name, min(raw) AS raw_name FROM exp WHERE name IS NOT NULL GROUP BY source, name
), r AS (
  SELECT DISTINCT source, raw FROM cat WHERE raw IS NOT NULL
)
SELECT s.row_pos, e.source, s.sci_name, e.raw_name FROM species_master s JOIN e ON e.name = s.sci_name
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.source = e.source AND r.raw = s.sci_name)"""

FULL_NAME_MATCH_REPORT_SQL = f"""WITH {EXPANDED_NAMES_CTE}, keys AS (
  SELECT DISTINCT source, shard, name FROM exp WHERE name IS NOT NULL
), entries AS (
  SELECT k.source, k.shard, s.row_pos, s.sci_name FROM species_master s JOIN keys k ON k.name = s.sci_name
), p AS (
  SELECT row_number() OVER (ORDER BY shard, row_pos) AS pos, sci_name FROM entries WHERE source = 'primary'
), q AS (
  SELECT row_number() OVER (ORDER BY row_pos) AS pos, sci_name FROM entries WHERE source = 'secondary'
), r AS (
  SELECT range + 1 AS pos FROM range((SELECT greatest((SELECT count(*) FROM species_master),
                                                      (SELECT count(*) FROM p), (SELECT count(*) FROM q))))
)
SELECT r.pos, p.sci_name AS "primary", q.sci_name AS secondary FROM r LEFT JOIN p USING (pos) LEFT JOIN q USING (pos)"""

SHARD_MATCH_LISTS_SQL = f"""WITH {EXPANDED_NAMES_CTE}, keys AS (
  SELECT DISTINCT source, shard, 'full' AS kind, name AS key FROM exp WHERE name IS NOT NULL
  UNION
  SELECT DISTINCT source, shard, 'short', {_short('name')} FROM exp WHERE {_short('name')} IS NOT NULL
), vals AS (
  SELECT row_pos, 'full' AS kind, sci_name AS v FROM species_master WHERE sci_name IS NOT NULL
  UNION ALL
  SELECT row_pos, 'short', {_short('sci_name')} FROM species_master WHERE {_short('sci_name')} IS NOT NULL
)
SELECT k.source, k.shard, k.kind, v.row_pos, v.v AS name,
       row_number() OVER (PARTITION BY k.source, k.shard, k.kind ORDER BY v.row_pos) AS pos
FROM vals v JOIN keys k ON k.kind = v.kind AND k.key = v.v"""

LOAD_MASTER_LIST_SQL = f"""
SELECT row_pos, common_name, sci_name, species_id, sci_name IS NOT NULL AS named, {_short('sci_name')} AS short_name,
       CASE WHEN sci_name IS NOT NULL
            THEN CAST(row_number() OVER (PARTITION BY sci_name ORDER BY row_pos) AS INTEGER) END AS dup_rank
FROM species_master"""

NEAR_MISS_NAMES_SQL = f"""WITH {EXPANDED_NAMES_CTE}, en AS (
  SELECT DISTINCT source, name, nullif({_fold('name')}, '') AS nk FROM exp WHERE name IS NOT NULL
), miss AS (
  SELECT row_pos, sci_name, nullif({_fold('sci_name')}, '') AS nk FROM flags WHERE NOT primary_full AND NOT secondary_full
)
SELECT m.row_pos, e.source, m.sci_name, list_sort(list(e.name)) AS candidates
FROM miss m JOIN en e ON e.nk = m.nk GROUP BY m.row_pos, e.source, m.sci_name"""

SHORT_ONLY_MATCHES_SQL = f"""WITH {EXPANDED_NAMES_CTE}, es AS (
  SELECT DISTINCT source, name, {_short('name')} AS sk FROM exp WHERE name IS NOT NULL
)
SELECT m.row_pos, e.source, m.sci_name, m.short_name, list_sort(list(e.name)) AS candidates
FROM m JOIN es e ON e.sk = m.short_name
WHERE NOT EXISTS (SELECT 1 FROM es f WHERE f.source = e.source AND f.name = m.sci_name)
GROUP BY m.row_pos, e.source, m.sci_name, m.short_name"""

SPECIES_FIRST_ATTRIBUTES_SQL = f"""WITH arec AS (
  SELECT 'primary' AS source, shard, row_pos, feature_id AS record_id, sci_name AS raw, common_name,
         listing_status AS status, pop_desc AS population, lead_office AS office,
         coalesce(len(geometry) > 0, false) AS shaped FROM range_primary
  UNION ALL
  SELECT DISTINCT 'secondary', 1, row_pos, object_id, Scientific_Name, Common_Name, ESA_Listing_Status,
         Distinct_Population_Segment_, Office_Name, coalesce(len(geometry) > 0, false) FROM range_secondary
), av AS (
  SELECT *, CASE WHEN regexp_matches(raw, '{_SYN}')
                 THEN split_part(raw, ' ', 1) || ' ' || regexp_extract(raw, '([^ ]*)$', 1) ELSE raw END AS name
  FROM arec
  UNION ALL
  SELECT *, regexp_extract(raw, '{_SYN}', 1) || ' ' || regexp_extract(raw, '([^ ]*)$', 1)
  FROM arec WHERE regexp_matches(raw, '{_SYN}')
)
SELECT source, name AS sci_name, record_id, common_name, status, population, office FROM (
  SELECT *, row_number() OVER (PARTITION BY source, name
                               ORDER BY CASE WHEN source = 'secondary' AND NOT shaped THEN 1 ELSE 0 END, shard, row_pos) AS r
  FROM av WHERE name IS NOT NULL) t
WHERE r = 1"""


def _variants(select: str, table: str, raw: str) -> str:
    """Both expanded variants of ``raw`` for each row of ``table`` (``select`` lists the kept columns)."""
    return f"""
  SELECT {select}, 1 AS variant, CASE WHEN regexp_matches({raw}, '{_SYN}')
         THEN split_part({raw}, ' ', 1) || ' ' || regexp_extract({raw}, '([^ ]*)$', 1) ELSE {raw} END AS name
  FROM {table}
  UNION ALL
  SELECT {select}, 2, regexp_extract({raw}, '{_SYN}', 1) || ' ' || regexp_extract({raw}, '([^ ]*)$', 1)
  FROM {table} WHERE regexp_matches({raw}, '{_SYN}')"""


MATCHED_PRIMARY_FEATURES_SQL = f"""WITH pv AS ({_variants('feature_id, shard, row_pos, sci_name, common_name', 'range_primary', 'sci_name')}
), hit AS (
  SELECT feature_id, name, min(variant) AS variant FROM pv
  WHERE name IN (SELECT sci_name FROM species_master WHERE sci_name IS NOT NULL) GROUP BY feature_id, name
)
SELECT p.feature_id, p.shard, p.row_pos, h.name AS sci_name, p.sci_name AS raw_name, p.common_name,
       row_number() OVER (ORDER BY p.shard, p.row_pos, h.variant) AS seq
FROM hit h JOIN range_primary p USING (feature_id)"""

MATCHED_SECONDARY_FEATURES_SQL = f"""WITH sec AS (
  SELECT DISTINCT object_id, row_pos, Scientific_Name, Common_Name, coalesce(len(geometry) = 0, true) AS empty
  FROM range_secondary
), sv AS ({_variants('object_id, row_pos, Scientific_Name, Common_Name, empty', 'sec', 'Scientific_Name')}
), pv AS ({_variants('feature_id', 'range_primary', 'sci_name')}
), wanted AS (
  SELECT DISTINCT sci_name FROM species_master WHERE sci_name IS NOT NULL
    AND sci_name IN (SELECT name FROM sv) AND sci_name NOT IN (SELECT name FROM pv WHERE name IS NOT NULL)
), hit AS (
  SELECT object_id, row_pos, Scientific_Name, Common_Name, empty, name, min(variant) AS variant FROM sv
  WHERE name IN (SELECT sci_name FROM wanted) GROUP BY ALL
)
SELECT object_id, row_pos, name AS Scientific_Name, Scientific_Name AS raw_name, Common_Name, empty,
       row_number() OVER (ORDER BY row_pos, variant) AS seq
FROM hit"""

# The attributes that should be the same on every piece of a secondary species.
SPECIES_WIDE_ATTRIBUTES = ["Common_Name", "ESA_Listing_Status", "Taxonomic_Serial_Number", "Lead_Agency",
                           "Office_Name", "Region_Name", "Species_Group", "Taxonomic_Family"]

SECONDARY_ATTRIBUTE_CONFLICTS_SQL = "WITH sec AS (SELECT DISTINCT * EXCLUDE (geometry) FROM range_secondary), vals AS (" + \
    "\n  UNION ALL\n".join(
        f"  SELECT DISTINCT Scientific_Name AS sci_name, '{a}' AS attribute, CAST({a} AS VARCHAR) AS value "
        f"FROM sec WHERE Scientific_Name IS NOT NULL" for a in SPECIES_WIDE_ATTRIBUTES) + """
)
SELECT sci_name, attribute, count(*) AS distinct_values, list(value ORDER BY value ASC NULLS FIRST) AS "values"
FROM vals GROUP BY sci_name, attribute HAVING count(*) >= 2"""

# Unicode White_Space without U+0020, as an RE2 character-class body.
_WS_NOT_SPACE = _WS.replace(r"\x{20}", "")

MASTER_NAME_HYGIENE_SQL = f"""WITH m AS (
  SELECT row_pos, sci_name, count(*) OVER (PARTITION BY sci_name) AS n FROM species_master
), t AS (
  SELECT *, string_split(trim(regexp_replace(sci_name, '[{_WS}]+', ' ', 'g')), ' ') AS tok,
         sci_name IS NULL OR NOT regexp_matches(sci_name, '[^{_WS}]') AS no_name
  FROM m
), f AS (
  SELECT row_pos, sci_name, list_sort(list_filter([
    CASE WHEN no_name THEN 'no_name' END,
    CASE WHEN regexp_matches(sci_name, '^[{_WS}]|[{_WS}]$') THEN 'outer_space' END,
    CASE WHEN regexp_matches(sci_name, '[{_WS_NOT_SPACE}]|[{_WS}][{_WS}]') THEN 'odd_space' END,
    CASE WHEN NOT no_name AND len(tok) = 1 THEN 'one_word' END,
    CASE WHEN NOT no_name AND len(tok) >= 3 THEN 'three_words' END,
    CASE WHEN NOT no_name AND (NOT regexp_matches(tok[1], '^\\p{{Lu}}') OR regexp_matches(substr(tok[1], 2), '\\p{{Lu}}'))
         THEN 'genus_case' END,
    CASE WHEN NOT no_name AND regexp_matches(array_to_string(tok[2:], ' '), '\\p{{Lu}}') THEN 'epithet_case' END,
    CASE WHEN sci_name IS NOT NULL AND n >= 2 THEN 'repeated' END], lambda x: x IS NOT NULL)) AS flags
  FROM t
)
SELECT row_pos, sci_name, flags FROM f WHERE len(flags) > 0"""

CATALOGUE_NAME_HYGIENE_SQL = f"""WITH {COMMON_CTE}, n AS (
  SELECT source, raw AS sci_name, count(*) AS records FROM crec WHERE raw IS NOT NULL GROUP BY source, raw
), t AS (
  SELECT *, list_filter(string_split(trim(regexp_replace(regexp_replace(sci_name, '\\(=[^)]*\\)', ' ', 'g'),
                                                         '[{_WS}]+', ' ', 'g')), ' '), lambda w: w <> '') AS tok
  FROM n
), f AS (
  SELECT source, sci_name, records, list_sort(list_filter([
    CASE WHEN regexp_matches(sci_name, '^[{_WS}]|[{_WS}]$') THEN 'outer_space' END,
    CASE WHEN regexp_matches(sci_name, '[{_WS_NOT_SPACE}]|[{_WS}][{_WS}]') THEN 'odd_space' END,
    CASE WHEN regexp_matches(sci_name, '{_SYN}') AND regexp_matches(regexp_extract(sci_name, '([^ ]*)$', 1), '^\\(=[^)]+\\)$')
         THEN 'trailing_synonym' END,
    CASE WHEN len(tok) > 2 THEN 'extra_words' END,
    CASE WHEN regexp_matches(sci_name, '\\(=[^)]*$') THEN 'unclosed_synonym' END,
    CASE WHEN coalesce(NOT regexp_matches(tok[1], '^\\p{{Lu}}\\p{{Ll}}*$'), false)
              OR regexp_matches(array_to_string(tok[2:], ' '), '\\p{{Lu}}') THEN 'case' END], lambda x: x IS NOT NULL)) AS flags
  FROM t
)
SELECT source, sci_name, flags, records FROM f WHERE len(flags) > 0"""

# Title case as the file stems use it: words split at spaces, hyphens, slashes and brackets.
_SEP = r"[ \-/()\[\]{}]"
_TOKEN = r"([^ \-/()\[\]{}]+|[ \-/()\[\]{}])"
_SMALL = "'a', 'an', 'and', 'by', 'for', 'in', 'of', 'on', 'or', 'the', 'to'"


def _title_case_ctes(source: str, col: str) -> str:
    """CTEs over ``source`` adding ``titled``, the title case of ``col``."""
    return f"""tk AS (
  SELECT *, regexp_extract_all({col}, '{_TOKEN}', 1) AS toks FROM {source}
), fw AS (
  SELECT *, list_position(list_transform(toks, lambda t: NOT regexp_matches(t, '^{_SEP}$')), true) AS fwi FROM tk
), tc AS (
  SELECT *, array_to_string(list_transform(toks, lambda t, i: CASE
      WHEN regexp_matches(t, '^{_SEP}$') THEN t
      WHEN regexp_matches(substr(t, 2), '\\p{{Lu}}') THEN t
      WHEN i <> fwi AND lower(t) IN ({_SMALL}) THEN lower(t)
      ELSE upper(substr(t, 1, 1)) || substr(t, 2) END), '') AS titled
  FROM fw
)"""


SPECIES_SLUGS_SQL = f"""WITH firsts AS ({SPECIES_FIRST_ATTRIBUTES_SQL}
), d AS (
  SELECT source, sci_name, common_name,
         CASE WHEN common_name IS NULL OR common_name = 'No common name' THEN sci_name ELSE common_name END AS display_name
  FROM firsts
), {_title_case_ctes('d', 'display_name')}
SELECT source, sci_name, common_name, display_name, replace(replace(titled, ' ', ''), '''', '') AS slug,
       'file:/data/ranges/export/' || replace(replace(titled, ' ', ''), '''', '') || '.shp' AS path
FROM tc"""

RESUME_PRIMARY_EXPORT_SQL = f"""WITH slugs AS ({SPECIES_SLUGS_SQL}
), done AS ({DONE_SLUGS_SQL}
)
SELECT sci_name, slug FROM slugs
WHERE source = 'primary' AND sci_name IN (SELECT sci_name FROM species_master WHERE sci_name IS NOT NULL)
  AND slug NOT IN (SELECT stem FROM done)"""

RESUME_SECONDARY_EXPORT_SQL = f"""WITH {RECORDS_CTE}, slugs AS ({SPECIES_SLUGS_SQL}
), done AS ({DONE_SLUGS_SQL}
), cnt AS (
  SELECT n.name, count(*) AS pieces, count(*) FILTER (WHERE len(r.geometry) > 0) AS shaped
  FROM names n JOIN recs r USING (source, record_id) WHERE n.source = 'secondary' GROUP BY n.name
)
SELECT s.sci_name, s.slug FROM slugs s JOIN cnt c ON c.name = s.sci_name
WHERE s.source = 'secondary'
  AND s.sci_name IN (SELECT sci_name FROM species_master WHERE sci_name IS NOT NULL)
  AND s.sci_name NOT IN (SELECT name FROM names WHERE source = 'primary')
  AND NOT (c.pieces > 1 AND c.shaped = 0)
  AND s.slug NOT IN (SELECT stem FROM done)"""

SLUG_COLLISIONS_SQL = f"""WITH {RECORDS_CTE}, slugs AS ({SPECIES_SLUGS_SQL}
), wanted AS (
  SELECT DISTINCT sci_name FROM species_master WHERE sci_name IS NOT NULL
), exported AS (
  SELECT s.source, s.sci_name, s.slug FROM slugs s
  WHERE s.sci_name IN (SELECT sci_name FROM wanted)
    AND (s.source = 'primary' OR s.sci_name NOT IN (SELECT name FROM names WHERE source = 'primary'))
)
SELECT slug, list_sort(list_distinct(list(sci_name))) AS species, list_sort(list_distinct(list(source))) AS sources,
       slug LIKE '%/%' OR slug = '' AS unsafe
FROM exported GROUP BY slug
HAVING count(DISTINCT (source, sci_name)) >= 2 OR slug LIKE '%/%' OR slug = ''"""

STALE_EXPORTS_SQL = f"""WITH slugs AS ({SPECIES_SLUGS_SQL}
), done AS ({DONE_SLUGS_SQL}
), pv AS ({_variants('feature_id, edited_at', 'range_primary', 'sci_name')}
), edits AS (
  SELECT name, max(edited_at) AS last_edit FROM pv WHERE name IS NOT NULL GROUP BY name
)
SELECT s.sci_name, s.slug, e.last_edit, d.modified_at AS exported_at
FROM slugs s JOIN done d ON d.stem = s.slug JOIN edits e ON e.name = s.sci_name
WHERE s.source = 'primary' AND s.sci_name IN (SELECT sci_name FROM species_master WHERE sci_name IS NOT NULL)
  AND e.last_edit > d.modified_at"""

EXPORT_PLAN_SQL = f"""WITH {RECORDS_CTE}, slugs AS ({SPECIES_SLUGS_SQL}
), done AS ({DONE_SLUGS_SQL}
), cnt AS (
  SELECT n.name, count(*) AS pieces, count(*) FILTER (WHERE len(r.geometry) > 0) AS shaped
  FROM names n JOIN recs r USING (source, record_id) WHERE n.source = 'secondary' GROUP BY n.name
), planned AS (
  SELECT s.sci_name, s.source, s.slug FROM slugs s LEFT JOIN cnt c ON c.name = s.sci_name AND s.source = 'secondary'
  WHERE s.sci_name IN (SELECT sci_name FROM species_master WHERE sci_name IS NOT NULL)
    AND (s.source = 'primary'
         OR (s.sci_name NOT IN (SELECT name FROM names WHERE source = 'primary') AND NOT (c.pieces > 1 AND c.shaped = 0)))
)
SELECT sci_name, source, slug, slug IN (SELECT stem FROM done) AS done,
       count(*) OVER (PARTITION BY slug) > 1 AS collides
FROM planned"""

ADDED_SPECIES_LOG_SQL = f"""WITH pv AS ({_variants('feature_id', 'range_primary', 'sci_name')}
), m AS (
  SELECT sci_name, min(row_pos) AS master_row FROM species_master WHERE sci_name IS NOT NULL GROUP BY sci_name
)
SELECT m.sci_name, m.master_row, m.sci_name || ' speciesID:  ' || m.master_row || '  | has been added' AS line
FROM m WHERE m.sci_name IN (SELECT name FROM pv WHERE name IS NOT NULL)"""

EXTRACT_PRIMARY_RANGES_SQL = f"""WITH {RECORDS_CTE}, slugs AS ({SPECIES_SLUGS_SQL}
), ids AS ({SPECIES_ID_LOOKUP_SQL}
), cnt AS (
  SELECT n.name, count(*) AS n_features, count(*) FILTER (WHERE len(r.geometry) > 0) AS n_parts
  FROM names n JOIN recs r USING (source, record_id) WHERE n.source = 'primary' GROUP BY n.name
)
SELECT s.sci_name, s.common_name, i.master_row, i.species_id, s.slug, c.n_features, c.n_parts
FROM slugs s JOIN ids i ON i.sci_name = s.sci_name JOIN cnt c ON c.name = s.sci_name
WHERE s.source = 'primary'"""

EXTRACT_SECONDARY_RANGES_SQL = f"""WITH {RECORDS_CTE}, slugs AS ({SPECIES_SLUGS_SQL}
), ids AS ({SPECIES_ID_LOOKUP_SQL}
), cnt AS (
  SELECT n.name, count(*) AS pieces, count(*) FILTER (WHERE len(r.geometry) > 0) AS shaped
  FROM names n JOIN recs r USING (source, record_id) WHERE n.source = 'secondary' GROUP BY n.name
)
SELECT s.sci_name, s.common_name, i.master_row, i.species_id, s.slug,
       CASE WHEN c.pieces = 1 THEN 1 ELSE c.shaped END AS n_parts
FROM slugs s JOIN ids i ON i.sci_name = s.sci_name JOIN cnt c ON c.name = s.sci_name
WHERE s.source = 'secondary' AND s.sci_name NOT IN (SELECT name FROM names WHERE source = 'primary')
  AND (c.pieces = 1 OR c.shaped > 0)"""
