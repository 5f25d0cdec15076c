"""DuckDB SQL fragments shared by the ``_sql`` modules."""

from collections.abc import Iterable

from wreckon.schema import COLUMNS, TABLES


def cast_integer(column: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+ *')"
        f" THEN try_cast(trim({column}, ' ') AS INTEGER) END)"
    )


def cast_decimal(column: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({column}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')"
        f" THEN try_cast(trim({column}, ' ') AS DOUBLE) END)"
    )


def level(column: str = "veh_dmag_scl_1_id") -> str:
    digits = f"regexp_replace({column}, '[^0-9]', '', 'g')"
    return (
        f"(CASE WHEN {column} = 'NO DAMAGE' THEN 0"
        f" WHEN length({digits}) = 1 THEN try_cast({digits} AS INTEGER) END)"
    )


def distinct(table: str) -> str:
    return f"(SELECT DISTINCT * FROM {table})"


def rank_query(
    query: str, measure: str, key: str, last: int | None = None, first: int = 1
) -> str:
    """Prepend a ``place`` rank column. If `last` is set, keep only ranks `first` to `last`."""
    order_by = f"{measure} DESC NULLS LAST, {key} NULLS LAST"
    qualify = f" QUALIFY place BETWEEN {first} AND {last}" if last else ""
    return f"SELECT row_number() OVER (ORDER BY {order_by})::INTEGER AS place, * FROM ({query}){qualify}"


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


UNITS, PERSONS, CHARGES, DAMAGES, ENDORSEMENTS, RESTRICTIONS = map(distinct, TABLES)
UNIT_COLUMNS = ", ".join(COLUMNS["units"])
USING_UNIT_KEY = "USING (crash_id, unit_nbr)"
HAS_UNIT_KEY = "crash_id IS NOT NULL AND unit_nbr IS NOT NULL"

SENTINELS = "('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')"
CASUALTIES = f"({cast_decimal('tot_injry_cnt')} + {cast_decimal('death_cnt')})"
KILLED = f"{cast_integer('death_cnt')} = 1"
KILLED_WITHOUT_AIRBAG = (
    f"prsn_type_id = 'DRIVER' AND prsn_airbag_id = 'NOT DEPLOYED' AND {KILLED}"
)
ALCOHOL = "(contrib_factr_1_id LIKE '%ALCOHOL%' OR contrib_factr_2_id LIKE '%ALCOHOL%')"
HIT_AND_RUN = "upper(charge) LIKE '%HIT AND RUN%'"
FULL_LICENCE = "drvr_lic_type_id IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')"
SEVERE_DAMAGE = "regexp_matches(concat(veh_dmag_scl_1_id, veh_dmag_scl_2_id), '[5-9]')"
INSURED = (
    "fin_resp_type_id IN"
    " ('PROOF OF LIABILITY INSURANCE', 'INSURANCE BINDER', 'LIABILITY INSURANCE POLICY')"
)
NO_DAMAGE_NOTE = "regexp_matches(damaged_property, 'NO DAMAGE|NONE')"
VALID_VIN = "regexp_full_match(vin, '[A-Za-z0-9]{17}')"
