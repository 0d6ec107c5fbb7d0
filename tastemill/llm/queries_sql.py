"""DuckDB reference SQL for testing the model-independent columns of the predefined queries."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
)"""

DOCUMENT_AND_SOURCE_SIZES = f"""
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (SELECT doc_id, source, len({_WORDS}) AS size FROM documents)
"""

# The ``held_out`` table lists the ids excluded from training. A space is the end token, as it can't collide with a word.
UNIGRAM_SCORES = f"""
WITH tokens AS (SELECT doc_id, unnest(list_append({_WORDS}, ' ')) AS token FROM documents),
counts AS (SELECT token, count(*) AS n FROM tokens ANTI JOIN held_out USING (doc_id) GROUP BY token)
SELECT doc_id, count(*) AS n_tokens, count(n) AS n_known, (SELECT sum(n)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(n, 0) + 1) / (SELECT sum(n) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id
"""

LONGEST_URL_RULES = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')
), parsed AS (
    SELECT page_id, coalesce(lower(regexp_extract(url, '://([^/?#]*)', 1)), '') AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, parsed.host, parsed.path, arg_max(rules.host || rules.path, len(rules.host || rules.path)) AS rule,
    arg_max(verdict, len(rules.host || rules.path)) AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || parsed.host, '.' || rules.host) AND starts_with(parsed.path, rules.path)
GROUP BY ALL
"""
