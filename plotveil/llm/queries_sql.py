"""DuckDB equivalents of the `queries` that can be expressed in SQL."""

# Only valid for pages that declare no URL aliases.
RULE_VERDICTS = """
WITH rules(action, domain, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), addresses AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(action, 'allow') AS verdict, NULL::VARCHAR AS blocked_as
FROM addresses LEFT JOIN LATERAL (
    SELECT domain || prefix AS rule, action FROM rules
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    ORDER BY length(rule) DESC LIMIT 1
) ON true
"""

ARCHIVE_RECORDS = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages)
SELECT page_id, strlen(payload)::BIGINT AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(sha1(payload), 1 + n // 4 * 5, 5))::INT >> 15 - n % 4 * 5) & 31)
        ] FOR n IN range(32)
    ], '') AS payload_digest,
    if(page_id = max(page_id) OVER same, 'response', 'revisit') AS record_type,
    nullif(max(page_id) OVER same, page_id) AS refers_to
FROM payloads WINDOW same AS (PARTITION BY payload)
"""
