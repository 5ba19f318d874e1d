with worded as (
    select row_number() over () as row_no, doc_id, coalesce(text, '') as content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') as words,
        [line for line in string_split(content, chr(10))
            if regexp_matches(line, '[^\x20\x09-\x0D]')] as lines
    from documents
),
windows as (
    select row_no, generate_subscripts(runs, 1) as start, unnest(runs) as run
    from (select row_no, [words[i:i + 7] for i in generate_series(1, len(words) - 7)] as runs
        from worded)
),
repeated as (
    select row_no, count(distinct start + step) as n
    from (select * from windows qualify count(*) over (partition by row_no, run) > 1), range(8) t(step)
    group by row_no
)
select doc_id, len(words) as n_words,
    length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) as n_symbols,
    len(lines) - len(list_distinct(lines)) as n_dup_lines,
    coalesce(n, 0) as n_repeat_words,
    n_words < 20 or 100 * n_repeat_words > 30 * n_words as base_failed
from worded left join repeated using (row_no)
