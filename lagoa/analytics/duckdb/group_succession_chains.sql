-- uses: dated_rows
WITH RECURSIVE memberships AS (
    SELECT DISTINCT grupo_economico, cnpj, ano * 12 + mes AS n
    FROM dated_rows
    WHERE cnpj IS NOT NULL AND grupo_economico <> 'OUTROS'
),
successors AS (
    SELECT a.grupo_economico, b.grupo_economico AS successor
    FROM (FROM memberships QUALIFY n = max(n) OVER (PARTITION BY grupo_economico)) AS a
    LEFT JOIN memberships AS b ON b.cnpj = a.cnpj AND b.n = a.n + 1
    GROUP BY a.grupo_economico, b.grupo_economico
    QUALIFY 1 = row_number() OVER (
        PARTITION BY a.grupo_economico ORDER BY count(b.cnpj) DESC, b.grupo_economico
    )
),
walks AS (
    SELECT *, grupo_economico AS final_group, 0 AS hops FROM successors
    UNION ALL
    SELECT walks.grupo_economico, walks.successor, onward.successor, hops + 1
    FROM walks
    JOIN successors AS onward ON onward.grupo_economico = walks.final_group
    WHERE onward.successor IS NOT NULL
)
SELECT * FROM walks QUALIFY hops = max(hops) OVER (PARTITION BY grupo_economico)
