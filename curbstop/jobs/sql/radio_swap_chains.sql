-- Every service walks forward until the links end or lead back to it.
-- uses: clean_billing, clean_devices
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.register AS source, b.register AS target
    FROM clean_billing a JOIN clean_devices d ON d.radio = a.radio JOIN clean_billing b ON b.register = d.register
    WHERE a.register <> b.register
), walks (chain_id, register, hops) AS (
    SELECT source, source, 0::BIGINT FROM links
    UNION ALL
    SELECT chain_id, target, hops + 1 FROM walks JOIN links ON source = register WHERE target <> chain_id
)
SELECT register, service_id, chain_id, hops, count(*) OVER walk AS chain_size,
    bool_or(register IS NOT DISTINCT FROM into_head.source) OVER walk AS is_ring
FROM walks JOIN clean_billing USING (register) LEFT JOIN links into_head ON into_head.target = chain_id
WINDOW walk AS (PARTITION BY chain_id)
QUALIFY into_head.source IS NULL OR (is_ring AND chain_id = min(register) OVER walk)
