WITH hashed AS (
    SELECT page_id, url,
        strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS hex_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes,
    -- Ten hex digits make eight of base 32.
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(hex_digest, 1 + digit // 8 * 10, 10))::BIGINT
                >> (35 - digit % 8 * 5)) & 31)
        ]
        FOR digit IN range(32)
    ], '') AS payload_digest,
    if(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
    if(page_id IS DISTINCT FROM original, original, NULL) AS refers_to,
    (coalesce(nullif(url, ''), 'about:blank'))
        .replace(chr(13), '%0D').replace(chr(10), '%0A').replace(chr(9), '%09').replace(' ', '%20')
        AS url
FROM hashed
