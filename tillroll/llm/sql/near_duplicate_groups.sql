with recursive worded as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') as words
    from documents where doc_id is not null
),
sets as (
    select doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        for i in generate_series(1, greatest(len(words) - 4, least(len(words), 1)))]) as shingles
    from worded
),
postings as (select distinct doc_id, len(shingles) as size, unnest(shingles) as shingle from sets),
links as materialized (
    select a.doc_id, b.doc_id as other
    from postings a join postings b using (shingle)
    group by a.doc_id, b.doc_id, a.size, b.size
    having 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reach as (
    select doc_id, doc_id as reached from sets
    union
    select reach.doc_id, other from reach join links on links.doc_id = reached
)
select doc_id, len(shingles) as n_shingles, component_id, doc_id = component_id as kept
from sets join (select doc_id, min(reached) as component_id from reach group by doc_id) using (doc_id)
