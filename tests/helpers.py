"""Build landed-line tables from small hand-written extract texts (all values made up for the tests)."""

import datetime as dt

SAVED = dt.datetime(2025, 3, 1, 12, 0, 0)


def landed(spark, files, folder="batch_t", saved_at=SAVED):
    """files: {file_name: text} or {file_name: [(saved_at, text), ...]} -> extract_lines DataFrame."""
    rows = []
    for name, content in files.items():
        versions = content if isinstance(content, list) else [(saved_at, content)]
        for saved, text in versions:
            for no, line in enumerate(text.split("\n"), start=1):
                rows.append((name, folder, saved, no, line))
    return spark.createDataFrame(rows, "file_name string, folder string, saved_at timestamp, line_no int, line string")


# Quantity file with namesakes, an idle entity and both margins (invented values).
Q24 = """\ufeffperiodo;conteudo;"Município";"0101 Alpha";"0202 Beta, lab. tests";"Total"
01/2024;qtd_aprovada;"100001 NORTH";1.200;300;1.500
01/2024;qtd_aprovada;"100002 TWIN";-;40;40
01/2024;qtd_aprovada;"200002 TWIN";60;-;60
01/2024;qtd_aprovada;"100003 IDLE";-;-;-
01/2024;qtd_aprovada;"Total";1.260;340;1.600
"""

# The matching amount file.
V24 = """\ufeffperiodo;conteudo;"Município";"0101 Alpha";"0202 Beta, lab. tests";"Total"
01/2024;valor_aprovado;"100001 NORTH";2.400,50;900,00;3.300,50
01/2024;valor_aprovado;"100002 TWIN";-;80,25;80,25
01/2024;valor_aprovado;"200002 TWIN";119,25;-;119,25
01/2024;valor_aprovado;"100003 IDLE";-;-;-
01/2024;valor_aprovado;"Total";2.519,75;980,25;3.500,00
"""

# A year later: reordered columns, a new quoted category, no amount file.
Q25 = "\n".join(
    [
        'periodo;conteudo;"Município";"0202 Beta, lab. tests";"0303 Gamma; ""new""";"0101 Alpha";"Total"',
        '01/2025;qtd_aprovada;"100001 NORTH";170;10;1.890;2.070',
        "",
    ]
)

GOLDEN = {
    "sia_qtd_aprovada_012024.csv": Q24,
    "sia_valor_aprovado_012024.csv": V24,
    "sia_qtd_aprovada_012025.csv": Q25,
}
