"""Naive DuckDB reference implementations of the corpus reports that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS size
    FROM benchmark
), item_windows AS (
    SELECT item_id, size, array_to_string(words[start : start + size - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM items WHERE size > 0)
), doc_windows AS (
    SELECT row_no, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM item_windows)) AS size FROM docs)
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::varchar, ',' ORDER BY item_id::varchar) AS items
    FROM (SELECT row_no, item_id, unnest(range(start, start + size)) AS place
          FROM doc_windows JOIN item_windows USING (phrase))
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
"""

LINE_DEDUP = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT DISTINCT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), ahead AS (
    SELECT doc_id, number AS first, list(line) OVER next_three AS texts, list(number) OVER next_three AS numbers
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW next_three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later AS (
    SELECT doc_id, first, numbers[size] AS last, texts[:size] AS run
    FROM (SELECT *, unnest(range(1, len(texts) + 1)) AS size FROM ahead)
    WHERE size = 3 OR strlen(array_to_string(run, '')) >= 200
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first) > 1
), marked AS (
    SELECT doc_id, line, number, deleted.doc_id IS NOT NULL AS gone,
        lag(deleted.doc_id) OVER (PARTITION BY doc_id ORDER BY number) IS NULL AS opens
    FROM lines LEFT JOIN (SELECT DISTINCT doc_id, unnest(range(first, last + 1)) AS number FROM later) deleted
    USING (doc_id, number)
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT gone), '') AS text,
        count(*) FILTER (gone AND opens) AS n_runs, count(*) FILTER (gone) AS n_removed
    FROM marked GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_runs, 0) AS n_runs, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

PASSAGE_DEDUP = r"""
WITH docs AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS MATERIALIZED (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), removed AS (
    SELECT doc_id, unnest(range(place, place + 20)) AS place
    FROM (FROM windows QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""
