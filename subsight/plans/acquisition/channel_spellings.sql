-- Spellings of each acquisition channel, with the most frequent one as its name.
WITH spellings AS (
    SELECT attribution_technical, count(*) AS subscribers,
           lower(regexp_replace(attribution_technical, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS same
    FROM subscribers WHERE attribution_technical IS NOT NULL GROUP BY attribution_technical
), named AS (
    SELECT *, first_value(attribution_technical) OVER (
        PARTITION BY same ORDER BY subscribers DESC, attribution_technical) AS channel
    FROM spellings
)
SELECT attribution_technical, subscribers, channel, attribution_technical <> channel AS differs FROM named
