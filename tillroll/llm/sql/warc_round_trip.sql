with payloads as (
    select page_id, coalesce(html, '') as payload,
        min(page_id) over (partition by coalesce(html, '')) as original
    from (select distinct page_id, html from pages where page_id is not null)
)
select page_id, strlen(payload) as payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[i:i + 4])::integer]
        for i in range(1, 160, 5)], '') as payload_digest,
    if(page_id = original, 'response', 'revisit') as record_type,
    nullif(original, page_id) as refers_to
from (select *, unhex(sha1(payload))::bit::varchar as bits from payloads)
