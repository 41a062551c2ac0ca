WITH tagged AS (
    SELECT
        visit_id, customer_id, visit_timestamp,
        string_split(regexp_extract(split_part(landing_url, '#', 1), '(?s)\?(.*)', 1), '&')
            AS pairs,
        [
            [pair[12:] FOR pair IN pairs IF split_part(pair, '=', 1) = tag][1]
            FOR tag IN ['utm_source', 'utm_medium']
        ] AS written,
        [
            if(
                contains(regexp_replace(text, '%[[:xdigit:]]{2}', '', 'g'), '%'),
                text,
                ifnull(try(url_decode(replace(text, '+', ' '))), text)
            )
            FOR text IN written
        ] AS decoded,
        [nullif(lower(regexp_replace(text, '^\p{Zs}+|\p{Zs}+$', '', 'g')), '') FOR text IN decoded]
            AS tags
    FROM (SELECT DISTINCT * FROM landing_visits)
)
SELECT
    visit_id, customer_id, visit_timestamp, tags[1] AS utm_source, tags[2] AS utm_medium,
    if(
        list_count(tags) = 0,
        'direct',
        (
            SELECT first(acquisition_channel_id ORDER BY rules.utm_medium IS NULL, rule_id)
            FROM utm_rules AS rules
            WHERE rules.utm_source = tags[1]
                AND (rules.utm_medium IS NULL OR rules.utm_medium = tags[2])
        )
    ) AS acquisition_channel_id
FROM tagged
