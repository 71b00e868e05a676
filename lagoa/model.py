"""Column names, keys and constants for the broadband access reports."""

# The standard report columns, in the order of the published layout.
REPORT_COLUMNS = (
    "ano",
    "mes",
    "grupo_economico",
    "empresa",
    "cnpj",
    "porte_prestadora",
    "uf",
    "municipio",
    "codigo_ibge",
    "faixa_velocidade",
    "velocidade",
    "tecnologia",
    "meio_de_acesso",
    "tipo_pessoa",
    "tipo_produto",
    "acessos",
)

SILVER_COLUMNS = ("uf", *(name for name in REPORT_COLUMNS if name != "uf"), "regiao")

# Source headers mapped to shorter column names than the default normalization would produce.
HEADER_NAMES = {
    "Porte da Prestadora": "porte_prestadora",
    "Código IBGE Município": "codigo_ibge",
    "Faixa de Velocidade": "faixa_velocidade",
    "Tipo de Pessoa": "tipo_pessoa",
    "Tipo de Produto": "tipo_produto",
}

# The report file naming convention, and substrings that identify column-layout and totals files.
REPORT_PREFIX = "Acessos_Banda_Larga_Fixa_"
REPORT_SUFFIX = ".csv"
NON_REPORT_WORDS = ("_colunas", "total")

# Brazil's five regions and their 27 federative units.
REGION_STATES = {
    "Norte": ("AC", "AP", "AM", "PA", "RO", "RR", "TO"),
    "Nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Centro-Oeste": ("DF", "GO", "MT", "MS"),
    "Sudeste": ("ES", "MG", "RJ", "SP"),
    "Sul": ("PR", "RS", "SC"),
}

# Values of meio_de_acesso, porte_prestadora and grupo_economico referenced by the analyses.
FIBRE = "Fibra"
ACCESS_MEDIA = (FIBRE, "Cabo Coaxial", "Cabo Metálico", "Rádio", "Satélite")
SMALL_PROVIDER = "Pequeno Porte"
NO_ECONOMIC_GROUP = "OUTROS"

# Number of digits in a provider id (CNPJ) and a municipality code (IBGE).
CNPJ_DIGITS = 14
IBGE_DIGITS = 7

# Provider attributes that can change over time for the same cnpj.
PROVIDER_ATTRIBUTES = ("empresa", "grupo_economico", "porte_prestadora")

# A slice is all rows that one provider reports for one municipality and month.
SLICE_KEY = ("cnpj", "codigo_ibge", "ano", "mes")

# A plan is one service offering within a slice. This key is unique in a well-formed report.
PLAN_KEY = (
    "ano",
    "mes",
    "cnpj",
    "codigo_ibge",
    "tecnologia",
    "meio_de_acesso",
    "faixa_velocidade",
    "velocidade",
    "tipo_pessoa",
    "tipo_produto",
)
