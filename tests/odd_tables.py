"""Raw tables sampled from small pools of edge-case values, so nulls, ties and duplicate keys are common.

All values are synthetic, and many are intentionally malformed.
"""

import random
from datetime import timedelta

from fleetlake.sources.extracts import RAW_TABLES
from tests.made_up import utc_time, contract, delivered_file_rows, keyword_row


def _numbered_variants(count: int, *templates: str) -> list[str]:
    return [template.format(i) for i in range(count) for template in templates]


BLANKS = [None, "", " \t"]
# Cover both sides of every time boundary used by a job, plus gaps of exactly 15 and 30 days.
TIMES = [
    utc_time(day) + timedelta(days=days, microseconds=micros)
    for day in ("2024-12-17", "2025-01-01", "2025-10-01", "2025-12-01")
    for days in (0, 15, 30)
    for micros in (-1, 0)
] + [utc_time("2023-12-31 23:30"), utc_time("2026-01-01")]
PLATES = [
    *BLANKS,
    "-",
    "SEM PLACA",
    *_numbered_variants(8, "ABC-123{}", "abc123{}", "\xa0ABC123{} "),
]
PLATES += _numbered_variants(70, "XYZ1D{:02d}")
DATES = [
    *BLANKS,
    *(
        "31/02/2024",
        "05/03/24",
        "2024-03-05",
        "01/01/0000",
        "29/02/2024",
        "01/01/0001",
        "31/12/9999",
    ),
    *3
    * (
        "5/3/2025",
        " 05/03/2025\t",
        "01/01/2025",
        "16/01/2025",
        "30/09/2025",
        "10/12/2025",
        "25/12/2025",
    ),
]
AMOUNTS = [
    *BLANKS,
    *("R$ -", "1e3", "1,2,3", "9" * 30, "R$ 0,00", "-R$5,5", ",5", "0,0000000005"),
    *3 * ("R$ 85,00", "R$\xa01.234,56", "120", "R$ 48.250,123456789"),
]
STATES = [*BLANKS, *3 * ("SP", " sp", "PR")]
CITIES = [
    *BLANKS,
    "santa luz d'oeste",
    "são tomé/sul",
    *3 * ("VILA-NOVA", " vila-nova\xa0"),
]
SHOPS = [
    *BLANKS,
    "OFICINA UM",
    " oficina um",
    "OFICINA DOIS",
    "ELÉTRICA TRÊS",
    "BOX A",
    "BOX B",
    "BOX C",
    "Z",
]
FLAGS = [*BLANKS, "NAO", *2 * ("SIM", " sim", "NÃO", "não")]

CONTRACT_VALUES = {
    "cpf": [
        *BLANKS,
        "n/d",
        "12.345.678/0001-99",
        *_numbered_variants(40, "{:011d}", "{:011d}-"),
    ],
    "associado": [
        *BLANKS,
        "123",
        "ana  maria",
        "ANA MARIA*",
        "Ana Mária",
        "Ana\tMaria",
        "Aan Maria",
        "José d'Ávila",
    ],
    "dt_nascimento": [*BLANKS, "01/01/1900", "ontem", *8 * ["05/03/1980"]],
    "telefone": [
        *BLANKS,
        "123",
        *20 * ["(00) 0000-0000"],
        *200 * [None],
        *_numbered_variants(9, "(11) 90000-000{}"),
    ],
    "email": [
        *BLANKS,
        "sem arroba",
        'a"b,c\nd@x.test',
        *200 * [None],
        " A@X.test",
        "a@x.test",
        "b@x.test",
    ],
    "estado": STATES,
    "cidade": CITIES,
    "placa": PLATES,
    "chassi": [
        *40 * BLANKS,
        "0" * 17,
        "CURTO",
        *_numbered_variants(8, "A{:016d}", "a-{:016d}"),
    ],
    "marca": [*BLANKS, "OUTROS", " imp/outros", "Alfa", "BETA-GAMA", "BETA GAMA"],
    "modelo": [
        *BLANKS,
        "---",
        "Cargo 1.6",
        "EURO-CARGO",
        "t.40",
        "T4 furgão",
        "x" * 3000 + " t40",
        "Zeta 16v",
    ],
    "ano_de_fabricacao": [None, 0, 99, 2015, 2024],
    "valor_fipe": AMOUNTS,
    "linha": [
        *BLANKS,
        "caminhão",
        "CAMINHAO",
        "TERCEIROS",
        "PESADOS",
        "PARTICULAR",
        'VANS, "PICAPES"',
    ],
    "dt_contrato": DATES,
    "situacao": [
        *BLANKS,
        "SUSPENSO",
        "ATIVO IRREGULAR",
        *3 * ("ATIVO", " ativo", "INATIVO"),
    ],
    "ingested_at": TIMES,
}
LOG_VALUES = {
    "placa": [*PLATES[:-10], "LOG0A00", "LOG0A01"],
    "imei_aparelho": [
        *BLANKS,
        "N/A",
        "42",
        *_numbered_variants(8, "{:015d}", "#{:015d}"),
    ],
    "empresa_rastreamento": [*BLANKS, "Sinal", "ÓRBITA"],
    "auto_eletrica_compativel": [
        *SHOPS,
        "OFICINA U",
        "ELETRICA TRES",
        "BOX",
        "NINGUÉM CONHECE",
    ],
    "valor_instalacao": AMOUNTS,
    "dt_envio": DATES,
    "dt_entrega": DATES,
    "dt_instalacao": DATES,
    "status_envio": [
        *BLANKS,
        "PENDENTE",
        "EXTRAVIADO",
        *2 * ("enviado", "ENTREGUE", "ENTREGUE\t", "n/a"),
    ],
    "status_instalacao": [
        *BLANKS,
        "REMOVIDO",
        "já possui",
        "JÁ POSSUI OUTRO",
        "JA POSSUI",
    ]
    + 5 * ["PENDENTE", "instalado"],
    "termo_assinado": FLAGS,
    "cidade": CITIES,
    "uf": STATES,
    "ingested_at": TIMES,
}
INSTALLER_VALUES = {
    "instalador": SHOPS,
    "cidade": CITIES,
    "uf": STATES,
    "telefone": [*BLANKS, "(11) 3000-0000"],
    "atende_leves": FLAGS,
    "atende_pesados": FLAGS,
    "valor_leves": AMOUNTS,
    "valor_pesados": AMOUNTS,
    "parceiro_azimute": [*FLAGS, "AZIMUTE"],
    "ingested_at": TIMES,
}
KEYWORDS = [
    *2 * [keyword_row("CARGO", "ALFA")],
    keyword_row("euro cargo", "BETA-GAMA"),
    keyword_row("T4", "DELTA"),
    keyword_row("T-40", "ALFA"),
    keyword_row("T 40", "DELTA"),
    keyword_row(None, "ALFA"),
    keyword_row("ZETA", None),
]

CSV_FIELDS = {
    "string": [
        *30 * ("", '""', "texto", " 007 ", '"R$ 1,50"', '"diz ""oi"""', "c:\\", '"\\"'),
        *('a"b', '"a"b', '"a', "a,b"),
    ],
    "integer": ["", '""', "2020", '"0099"', "0", "20200", "-1", " 20"],
    "timestamp": [
        *3
        * (
            "2025-01-31 23:59:59 UTC",
            '"0001-01-01 00:00:00.5 UTC"',
            "2024-02-29 01:02:03.123456 UTC",
        ),
        *(
            "",
            "2025-02-29 00:00:00 UTC",
            "2025-01-01 24:00:00 UTC",
            "2025-01-01 00:00:60 UTC",
            "2025-01-01 00:00:00",
        ),
        *("0000-01-01 00:00:00 UTC", "2025-01-01 00:00:00.1234567 UTC"),
    ],
}


def _random_rows(
    rng: random.Random, values_by_column: dict[str, list], count: int
) -> list[dict]:
    """Generate random rows, including exact duplicates and near-duplicates that differ in one column."""
    rows = []
    for _ in range(count):
        row = {
            column: rng.choice(choices) for column, choices in values_by_column.items()
        }
        if rows and rng.random() < 0.3:
            changed_column = rng.choice(list(row))
            row = rng.choice(rows) | rng.choice(
                [
                    {},
                    {changed_column: row[changed_column]},
                    {changed_column: row[changed_column]},
                ]
            )
        rows.append(row)
    return rows


def _model_families() -> list[dict]:
    """Build contracts whose model words just meet or just miss the keyword support and agreement thresholds."""
    brands_by_model = {
        "cinco cinco xy": 5 * ["alfa"] + [None, ""],
        "quatro": 4 * ["alfa"] + ["OUTROS"],
        "noventa": 9 * ["alfa"] + ["delta"],
        "oitenta": 8 * ["alfa"] + ["delta"],
        "supercargo": 5 * ["alfa"],
    }
    return [
        contract(f"{model}{i}", modelo=model, marca=brand)
        for model, brands in brands_by_model.items()
        for i, brand in enumerate(brands)
    ]


def _delivered_lines(rng: random.Random) -> list[dict]:
    files = [("desconhecida", "a,b", "1,2")]
    for raw_table in RAW_TABLES:
        header = ",".join(raw_table.schema.names)
        for first_line in (header, "\ufeff" + header, header.upper(), header + ","):
            field_choices = [
                CSV_FIELDS[column.dataType.typeName()] for column in raw_table.schema
            ]
            files.append(
                (
                    raw_table.name,
                    first_line,
                    "",
                    header,
                    *(",".join(map(rng.choice, field_choices)) for _ in range(25)),
                )
            )
        files.append((raw_table.name, header))
    lines = [
        line
        for file_id, file in enumerate(files)
        for line in delivered_file_rows(file_id, *file)
    ]
    headerless_lines = delivered_file_rows(len(files), "ref_marcas", "", "a,b")[1:]
    return lines + headerless_lines + rng.sample(lines, 60)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every raw table, as keyword arguments for ``write_tables``."""
    rng = random.Random(seed)
    return {
        "contracts": _random_rows(rng, CONTRACT_VALUES, 400) + _model_families(),
        "log": _random_rows(rng, LOG_VALUES, 600),
        "installers": _random_rows(rng, INSTALLER_VALUES, 40),
        "keywords": KEYWORDS + [keyword_row("--", "QUALQUER")] * (seed % 2 == 0),
        "lines": _delivered_lines(rng),
    }
