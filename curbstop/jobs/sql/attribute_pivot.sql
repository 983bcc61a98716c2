-- uses: attribute_texts
SELECT meter_number,
    CASE WHEN regexp_full_match(multiplier, '(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*')
        THEN try_cast(regexp_replace(multiplier, '\s', '', 'g') AS DOUBLE) END AS multiplier,
    radio, register
FROM attribute_texts
