"""Reference implementations of ``queries`` in plain DuckDB SQL, not designed to scale.

Each statement expects its input tables as views of the same name. Tests compare the Spark results against these.
"""


def _words(table: str, key_col: str, word_pattern: str, fold: bool) -> str:
    text_expr = (
        "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
        if fold
        else "text"
    )
    return f"SELECT {key_col}, text, regexp_extract_all(coalesce({text_expr}, ''), '{word_pattern}') AS words FROM {table}"


_NON_BLANK = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

REPEATED_PASSAGES_SQL = f"""
WITH texts AS ({_words("documents", "doc_id", _NON_BLANK, fold=False)}),
windows AS (SELECT doc_id, place, words[place:place + 12] AS wording FROM texts, range(1, len(words) - 11) p(place)),
repeated AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY wording)),
removed AS (SELECT doc_id, list(DISTINCT place + step) AS places FROM repeated, range(13) s(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(len(places), 0) AS n_removed,
    sha256(coalesce(array_to_string(
        list_filter(words, lambda word, place: NOT coalesce(list_contains(places, place), false)), ' '
    ), '')) AS kept_sha256
FROM texts LEFT JOIN removed USING (doc_id)
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS ({_words("documents", "doc_id", _ALPHANUMERIC, fold=True)}),
items AS (
    SELECT item_id, words, least(len(words), 13) AS width
    FROM ({_words("benchmark", "item_id", _ALPHANUMERIC, fold=True)}) WHERE len(words) > 0
),
sought AS (
    SELECT item_id, words[place:place + width - 1] AS wording FROM items, range(1, len(words) - width + 2) p(place)
),
windows AS (
    SELECT doc_id, place, width, words[place:place + width - 1] AS wording
    FROM texts, (SELECT DISTINCT width FROM items), range(1, len(words) - width + 2) p(place)
),
hits AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM windows JOIN sought USING (wording), range(width) s(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE texts AS ({_words("documents", "doc_id", _NON_BLANK, fold=True)}),
shingles AS (
    SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT DISTINCT doc_id, array_to_string(words[place:place + 3], ' ') AS shingle
        FROM texts, range(1, greatest(len(words) - 2, 2)) p(place) WHERE len(words) > 0
    )
),
links AS (
    SELECT one.doc_id, other.doc_id AS partner FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM texts
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id) WHERE origin < partner
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(origin) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id) GROUP BY doc_id
"""

# Covers only the ``quality_verdicts`` columns that do not require a tokenizer.
QUALITY_COUNTS_SQL = f"""
WITH texts AS ({_words("documents", "doc_id", _NON_BLANK, fold=False)}),
repeated AS (
    SELECT doc_id, place FROM texts, range(1, len(words) - 6) p(place)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[place:place + 7]) > 1
),
repeats AS (SELECT doc_id, count(DISTINCT place + step) AS covered FROM repeated, range(8) s(step) GROUP BY doc_id),
lined AS (
    SELECT *, list_filter(
        string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '{_NON_BLANK}')
    ) AS lines
    FROM texts
)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
    len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
    len(words) < 20 OR 100 * coalesce(covered, 0) > 30 * len(words) AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""

# Covers only the ``license_labels`` columns that do not require a license template.
LICENSE_MENTIONS_SQL = f"""
WITH texts AS ({_words("documents", "doc_id", _ALPHANUMERIC, fold=True)}),
mentions AS (
    SELECT doc_id, place - 1 AS first_word, CASE
        WHEN words[place:place + 1] = ['cc', 'by'] THEN 'cc-by'
        WHEN words[place:place + 2] = ['general', 'public', 'license'] THEN 'gpl'
        WHEN words[place:place + 2] = ['all', 'rights', 'reserved'] THEN 'reserved'
    END AS mentioned
    FROM texts, range(1, len(words)) p(place) WHERE mentioned IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(mentioned) AS n_base, min(first_word) AS first_word,
    max(first_word) AS last_word, coalesce(string_agg(DISTINCT mentioned, ',' ORDER BY mentioned), '') AS base_labels
FROM texts LEFT JOIN mentions USING (doc_id) GROUP BY doc_id
"""
