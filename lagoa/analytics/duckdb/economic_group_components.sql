WITH RECURSIVE memberships AS (
    SELECT DISTINCT cnpj, nullif(grupo_economico, 'OUTROS') AS owner
    FROM acessos_bronze
    WHERE cnpj IS NOT NULL
),
reachable AS (
    SELECT cnpj, cnpj AS relative FROM memberships
    UNION
    SELECT reachable.cnpj, b.cnpj
    FROM reachable
    JOIN memberships AS a ON a.cnpj = reachable.relative
    JOIN memberships AS b ON b.owner = a.owner
)
SELECT cnpj, min(relative) AS family_id, count(*) AS family_size FROM reachable GROUP BY cnpj
