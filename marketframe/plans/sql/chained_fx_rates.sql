WITH RECURSIVE rates AS {{usable_rates}}, links AS (
    SELECT date, base AS source, quote AS target, rate FROM rates
    UNION ALL
    SELECT r.date, r.quote, r.base, 1 / r.rate
    FROM rates r ANTI JOIN rates o ON o.date = r.date AND o.base = r.quote AND o.quote = r.base
), chains AS (
    SELECT date, target AS currency, ['USD', target] AS codes, rate
    FROM links
    WHERE source = 'USD' AND target <> 'USD'
    UNION ALL
    SELECT c.date, l.target, list_append(c.codes, l.target), c.rate * l.rate
    FROM chains c JOIN links l ON l.date = c.date AND l.source = c.currency
    WHERE NOT list_contains(c.codes, l.target)
)
SELECT date, currency, CAST(len(codes) - 1 AS INTEGER) AS hops, array_to_string(codes, '>') AS path, rate
FROM chains
QUALIFY row_number() OVER (PARTITION BY date, currency ORDER BY len(codes), codes) = 1
