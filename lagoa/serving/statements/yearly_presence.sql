-- Each provider's presence in each municipality against the year before: kept, entered or left.
WITH
monthly AS (
    SELECT ano, mes, cnpj, codigo_ibge, coalesce(sum(acessos), 0) AS total
    FROM dated_acessos
    WHERE cnpj IS NOT NULL AND codigo_ibge IS NOT NULL
    GROUP BY ano, mes, cnpj, codigo_ibge
),
peaks AS (
    SELECT ano, cnpj, codigo_ibge, max(total) AS peak FROM monthly GROUP BY ano, cnpj, codigo_ibge
),
-- Naming the peak lets the years come from the shuffle of the peaks instead of another scan.
years AS (SELECT DISTINCT ano FROM peaks WHERE peak IS NOT NULL),
compared AS (
    SELECT ano, cnpj, codigo_ibge, earlier.peak AS peak_before, peaks.peak AS peak_now
    FROM peaks
    FULL JOIN (SELECT ano + 1 AS ano, cnpj, codigo_ibge, peak FROM peaks) AS earlier
        USING (ano, cnpj, codigo_ibge)
)
SELECT
    *,
    CASE
        WHEN peak_before IS NULL THEN 'entered'
        WHEN peak_now IS NULL THEN 'left'
        ELSE 'kept'
    END AS presence
FROM compared
WHERE ano IN (SELECT ano FROM years INTERSECT SELECT ano + 1 FROM years)
