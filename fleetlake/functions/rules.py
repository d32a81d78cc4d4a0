"""Business rules shared by several tables, defined in one place.

Predicates without arguments expect the cleaned columns under their standard names.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake import vocabulary as V
from fleetlake.functions.text import clean, empty_as_null, map_values

# Ordered stages from a signed contract to a working tracker.
FUNNEL_STAGES = ("contracted", "shipped", "delivered", "installed")


def vehicle_line(category: Column | str) -> Column:
    """Normalize a category and map synonyms to their canonical vehicle line."""
    line_by_synonym = {
        synonym: line
        for line, synonyms in V.LINE_SYNONYMS.items()
        for synonym in synonyms
    }
    category = clean(category)
    return F.coalesce(map_values(category, line_by_synonym), category)


def says_yes(flag: Column | str) -> Column:
    """True if the raw flag normalizes to yes; false for any other value, including null."""
    return clean(flag).eqNullSafe(V.YES)


def accreditation(flag: Column | str) -> Column:
    """Return the accredited network's name if the raw flag is yes, otherwise null."""
    return F.when(says_yes(flag), V.ACCREDITED_NETWORK)


def stated_brand(brand: Column | str) -> Column:
    """Return the normalized brand, or null for an unknown-brand placeholder."""
    brand = clean(brand)
    return F.when(~brand.isin(*V.UNKNOWN_BRANDS), brand)


def known_brand(brand: Column | str) -> Column:
    """Return the stated brand if it is non-empty and thus usable for brand inference, otherwise null."""
    return empty_as_null(stated_brand(brand))


def is_heavy() -> Column:
    """True if heavy-vehicle pricing applies; false if the vehicle line is unknown."""
    return F.col("linha_veiculo").eqNullSafe(V.HEAVY)


def list_price() -> Column:
    """Return the installer's price for the vehicle line."""
    return F.when(is_heavy(), F.col("preco_pesados")).otherwise(F.col("preco_padrao"))


def is_active() -> Column:
    """True if the contract is active, whether or not it is in good standing."""
    return F.col("status_contrato").isin(V.ACTIVE, V.ACTIVE_IRREGULAR)


def in_good_standing() -> Column:
    """True if the contract is active and in good standing. Operations only follows up on these contracts."""
    return F.col("status_contrato") == V.ACTIVE


def is_cancelled() -> Column:
    """True if the contract is cancelled."""
    return F.col("status_contrato") == V.CANCELLED


def is_unsent() -> Column:
    """True if the tracker is ordered but not yet shipped."""
    return F.col("status_envio") == V.PENDING


def is_sent() -> Column:
    """True if the tracker's latest shipping status is sent."""
    return F.col("status_envio") == V.SENT


def has_arrived() -> Column:
    """True if the tracker was delivered or required no shipping."""
    return F.col("status_envio").isin(V.DELIVERED, V.NO_SHIPPING)


def is_pending_installation() -> Column:
    """True if the installation is pending."""
    return F.col("status_instalacao") == V.PENDING


def in_transit() -> Column:
    """True if the tracker is in transit and its installation is pending."""
    return is_sent() & is_pending_installation()


def is_idle_stock() -> Column:
    """True if the tracker was delivered to the installer and its installation is pending."""
    return (F.col("status_envio") == V.DELIVERED) & is_pending_installation()


def is_installed() -> Column:
    """True if the tracker is installed in the vehicle."""
    return F.col("status_instalacao") == V.INSTALLED


def is_removed() -> Column:
    """True if the tracker was installed and later removed."""
    return F.col("status_instalacao") == V.REMOVED


def has_preinstalled_tracker() -> Column:
    """True if the status contains the already-equipped marker, alone or within free text."""
    return F.col("status_instalacao").contains(V.ALREADY_EQUIPPED)


def is_protected() -> Column:
    """True if the vehicle has an installed or preinstalled tracker; false if the status is unknown."""
    return (is_installed() | has_preinstalled_tracker()).eqNullSafe(True)


def funnel_stage_index() -> Column:
    """Return the zero-based index in :data:`FUNNEL_STAGES` of the furthest stage the statuses indicate."""
    return (
        F.when(is_installed(), 3).when(has_arrived(), 2).when(is_sent(), 1).otherwise(0)
    )


def lacks_consent() -> Column:
    """True if the tracker is installed but the member has not signed the consent form."""
    return is_installed() & (F.col("termo_assinado") == V.NO)
