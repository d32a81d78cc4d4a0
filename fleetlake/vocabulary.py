"""Categorical values used by the source systems, after trimming and upper-casing."""

# Contract statuses.
ACTIVE = "ATIVO"
ACTIVE_IRREGULAR = "ATIVO IRREGULAR"
CANCELLED = "INATIVO"

# Shipping statuses. PENDING is an installation status too.
PENDING = "PENDENTE"
SENT = "ENVIADO"
DELIVERED = "ENTREGUE"
NO_SHIPPING = "N/A"

# Installation statuses.
INSTALLED = "INSTALADO"
REMOVED = "REMOVIDO"
ALREADY_EQUIPPED = "JÁ POSSUI"

# Flag column values.
YES = "SIM"
NO = "NÃO"

# Vehicle lines, each mapped to its category aliases.
HEAVY = "PESADOS"
LINE_SYNONYMS = {
    HEAVY: ("CAMINHÃO", "TERCEIROS", "MAQUINAS"),
    "LEVES": ("PARTICULAR",),
    "CARRETAS": ("GUINDASTE HID VEIC MD 45007",),
}

# Placeholder values for an unknown brand.
OTHER_BRAND = "OUTROS"
UNKNOWN_BRANDS = (OTHER_BRAND, "IMP/OUTROS")

# Labels shown on the dashboard.
ACCREDITED_NETWORK = "AZIMUTE"
UNLINKED_PARTNER = "PARCEIRO NÃO VINCULADO"
