-- Murmur3 (x86, 32 bits, seed 42) over the filled attributes of each technology. Every value is
-- turned into the steps that it applies to the hash, and the steps are then folded in order.
WITH combinations AS (
    SELECT DISTINCT tecnologia, meio_de_acesso, faixa_velocidade FROM acessos_bronze
),
encoded AS (
    SELECT *, [
        [CAST('0x' || hex(text)[i:i + 1] AS HUGEINT) FOR i IN range(1, 2 * strlen(text), 2)]
        FOR text IN [tecnologia, meio_de_acesso, faixa_velocidade] IF text IS NOT NULL
    ] AS texts
    FROM combinations
),
planned AS (
    SELECT *, flatten([
        [
            {op: 'mix', x: b[i] + (b[i + 1] << 8) + (b[i + 2] << 16) + (b[i + 3] << 24)}
            FOR i IN range(1, len(b) - 2, 4)
        ] || [
            {op: 'mix', x: if(byte < 128, byte, byte + 4294967040)}
            FOR byte IN b[len(b) // 4 * 4 + 1:]
        ] || [
            {op: 'xor', x: len(b)}, {op: 'shift', x: 16}, {op: 'times', x: 2246822507},
            {op: 'shift', x: 13}, {op: 'times', x: 3266489909}, {op: 'shift', x: 16}
        ]
        FOR b IN texts
    ]) AS steps
    FROM encoded
),
hashed AS (
    SELECT *, list_reduce([{op: 'seed', x: 42}] || steps, lambda h, step: {op: 'hash', x:
        CASE step.op
            -- Multiplying by 2^32 + 1 writes a word twice, so that a shift rotates it.
            WHEN 'mix' THEN (xor(
                h.x,
                ((step.x * 3432918353 % 4294967296 * 4294967297) >> 17) * 461845907 % 4294967296
            ) * 4294967297 >> 19) * 5 + 3864292196
            WHEN 'xor' THEN xor(h.x, step.x)
            WHEN 'shift' THEN xor(h.x, h.x >> step.x)
            ELSE h.x * step.x
        END % 4294967296
    }).x AS word
    FROM planned
)
SELECT
    tecnologia, meio_de_acesso, faixa_velocidade,
    CAST(if(word = 2147483648, -word, least(word, 4294967296 - word)) AS INT) AS sk_tecnologia
FROM hashed
