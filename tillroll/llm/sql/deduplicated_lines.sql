with lines as (
    select distinct doc_id, generate_subscripts(parts, 1) as line_no, unnest(parts) as line
    from (select doc_id, string_split(text, chr(10)) as parts from documents where doc_id is not null)
),
sets as (
    select doc_id, line_no, list_distinct(regexp_extract_all(lower(line), '[^ \t\r]+')) as words
    from lines
),
postings as (select doc_id, line_no, len(words) as size, unnest(words) as word from sets),
repeats as (
    select a.doc_id, a.line_no
    from postings a join postings b
        on a.word = b.word and (a.doc_id, a.line_no) > (b.doc_id, b.line_no)
    where 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
    group by a.doc_id, a.line_no, a.size, b.doc_id, b.line_no, b.size
    having 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
cleaned as (
    select doc_id, string_split(text, chr(10)) as parts,
        list_filter(parts, lambda line, i: not list_contains(coalesce(removed, []), i)) as staying
    from documents
    left join (select doc_id, list(line_no) as removed from repeats group by doc_id) using (doc_id)
)
select doc_id, if(staying = [], '', array_to_string(staying, chr(10))) as text,
    coalesce(len(parts), 0) as n_lines, coalesce(len(parts) - len(staying), 0) as n_removed
from cleaned
