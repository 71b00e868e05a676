"""Small edge-case datasets with many nulls, duplicates, ties and unparseable values.

All data is synthetic, including the deliberately malformed numbers and JSON.
"""

import random
from datetime import datetime

import pyarrow.parquet as pq

from lagoa.sources.datasets import (
    ARCHIVE_SCHEMA,
    FEED_SCHEMA,
    FILE_SCHEMA,
    REPORT_SCHEMA,
    REQUEST_SCHEMA,
)
from tests.support import (
    START,
    make_arrow_table,
    make_feed_line,
    make_line,
    report_name,
)

# Maps each column to (typical values, edge-case values).
_VALUES = {
    "ano": (
        ["2023", "2024", "2025"],
        [" 2024\t", "2024.0", "23", "-5", "2027", "99999999", "n/d"],
    ),
    "mes": (
        ["1", "2", "3", "4", "6", "11", "12"],
        ["03", "0", "13", "123", "-1", "jan", "+2", ""],
    ),
    "grupo_economico": (
        ["OUTROS", "OUTROS", "OUTROS", "GRUPO A"],
        ["outros", "GRUPO B", "Á", ""],
    ),
    "empresa": (
        ["Alfa Net", "Beta Net"],
        ["alfa  net ", " Ação\tNet", "Á", "😀", '"a";'],
    ),
    "cnpj": (
        [f"{n:014d}" for n in range(1, 7)],
        ["1", "00.000.000/0000-01", "", "x", "9" * 15],
    ),
    "porte_prestadora": (["Pequeno Porte", "Grande Porte"], ["pequeno porte"]),
    "uf": (["CE", "SP"], ["ce", "CE ", "XX", "RS", ""]),
    "municipio": (["Vila Um", "Vila Dois"], ["VILA UM", " ", "￿", "😀"]),
    "codigo_ibge": ([f"900000{n}" for n in range(1, 6)], ["9000009", "900", ""]),
    "faixa_velocidade": (["Até 1Mbps", "> 300Mbps"], ["Fibra", ""]),
    "velocidade": (
        ["100", "100,00", "0,5", "1", "10", "50", "300", "700"],
        [
            "1.024,5",
            "1.000",
            "12.5",
            "1e3",
            "1e50",
            "-1",
            "0",
            "NaN",
            "5f",
            " 2,675 ",
            ",125",
            "",
        ],
    ),
    "tecnologia": (["FTTH", "VSAT"], ["ftth", "Fibra", "Não informada"]),
    "meio_de_acesso": (
        ["Fibra", "Fibra", "Rádio"],
        ["Fibra ", "Satélite", "> 300Mbps"],
    ),
    "tipo_pessoa": (
        ["Pessoa Física", "Pessoa Jurídica"],
        ["Jurídica", "pessoa jurídica"],
    ),
    "tipo_produto": (["INTERNET"], ["LINK_DEDICADO", "TELEMETRIA"]),
    "acessos": (
        ["1", "2", "5", "60"],
        ["0", "-3", " 12 ", "12.7", "1.234", "7,0", "2147483648", "1e3", "١٢", ""],
    ),
}

_PROPERTIES = [
    '{"k": 1}',
    ' {"a": [1, {"k": 9}], "k": -7} ',
    '{"k": 9223372036854775807}',
    '{"k": 9223372036854775808}',
    '{"k": 2.0}',
    '{"k": 1e2}',
    '{"k": "3"}',
    '{"k": null}',
    '{"k": true}',
    '{"k": [4]}',
    '{"K": 5}',
    '{"a": {"k": 6}}',
    '[{"k": 7}]',
    '{"k": 8',
    '{"k": 8, "a": }',
    '{"k": 8} trailing',
    '{"k": 8}}',
    '{"k": 8}, "a": 1',
    '{"k": 8}{"k": 8}',
    "{'k': 8}",
    '{"k": 08}',
    "8",
    "",
    None,
]

_FILE_PATHS = [
    report_name("2024"),
    f"carga total/{report_name('2024')}",
    "a/b/Acessos_Banda_Larga_Fixa_2023.CSV",
    report_name("2024_Colunas"),
    report_name("SubTOTAL"),
    report_name("2024") + ".bak",
    report_name("2024") + " ",
    report_name("2024").lower(),
    report_name("2024") + "/",
    "",
]

_SCHEMAS = {
    "acessos_bronze": REPORT_SCHEMA,
    "acessos_feed": FEED_SCHEMA,
    "landing_files": FILE_SCHEMA,
    "source_archives": ARCHIVE_SCHEMA,
    "sql_requests": REQUEST_SCHEMA,
    "events": "event_type string, props string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_returnflag string, "
    "l_quantity double, l_extendedprice double",
    "orders": "o_orderkey bigint, o_orderdate timestamp_ntz",
    "part": "p_partkey bigint, p_type string, p_brand string",
}


def make_edge_case_lines(count, seed):
    rng = random.Random(seed)

    def sample_value(typical, edge_cases):
        return rng.choice([*edge_cases, None, None] if rng.random() < 0.12 else typical)

    lines = [
        {name: sample_value(*values) for name, values in _VALUES.items()}
        for _ in range(count)
    ]
    special_cases = [
        dict.fromkeys(_VALUES),
        make_line(codigo_ibge="9000077", uf=None),
        make_line(
            cnpj="00000000000077", meio_de_acesso="Rádio", acessos=None, velocidade=None
        ),
        make_line(cnpj="00000000000078", acessos=2**31 - 1),
    ]
    return lines + lines[: count // 10] + special_cases * 2


def make_edge_case_feed(bronze, count, seed):
    """Build a feed of updates and inserts to bronze with tied, null and out-of-order timestamps."""
    rng = random.Random(seed)
    records = rng.sample(bronze, count // 4) * 2 + make_edge_case_lines(
        count // 2, seed + 1
    )
    records.append(make_line(cnpj="00000000000088"))
    lines = [
        make_feed_line(
            line_id,
            delivery_id=rng.randrange(4),
            sent=rng.choice([None, 0, 24, 24, 50]),
            received=rng.choice([24, 25, 48, 300]),
            **{**record, "acessos": rng.choice([record["acessos"], "3", None])},
        )
        for line_id, record in enumerate(records)
    ]
    lines += rng.sample(lines, count // 5)
    rng.shuffle(lines)
    return lines


def write_edge_case_datasets(output_dir):
    rng = random.Random(3)
    bronze = make_edge_case_lines(1500, seed=1)
    amounts = [1.0, 2.5, -4.0, None, float("nan"), float("inf"), float("-inf")]
    choices = (
        [1, 2, 3, 4],
        [1, 2, 3, 4, None],
        [1, 2, None],
        ["A", None],
        amounts,
        amounts,
    )
    datasets = {
        "acessos_bronze": bronze,
        "acessos_feed": make_edge_case_feed(bronze, 600, seed=2),
        "landing_files": [(n, path, START, b"") for n, path in enumerate(_FILE_PATHS)],
        "events": [(text, text) for text in _PROPERTIES * 2]
        + [("all", t) for t in _PROPERTIES],
        "lineitem": [tuple(map(rng.choice, choices)) for _ in range(400)],
        "orders": [(1, datetime(1999, 12, 31)), (2, datetime(2000, 1, 1)), (3, None)],
        "part": [(1, "STEEL", "B1"), (2, "STEEL", None), (3, None, "STEEL")],
    }
    return write_datasets(output_dir, datasets)


def write_datasets(output_dir, datasets):
    """Write every input dataset as Parquet, using an empty table for any not provided."""
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            make_arrow_table(datasets.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
