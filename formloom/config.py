"""Static configuration of the modelling job: type map, common columns, bridge names.

Everything the job needs to know about a document family lives in :class:`ProductSpec`, so a
second family only needs a second spec.  The values below must stay exactly as they are:
they decide column names, column types and which fields become bridge tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Declared form type -> column type.  Keys are compared case-sensitively; any other type,
# NULL included, falls back to "string".
FORM_TYPE_MAP: dict[str, str] = {
    "text": "string",
    "date": "date",
    "select": "string",
    "one": "decimal(38,0)",
    "textarea": "string",
    "radio": "string",
    "subform": "string",
    "researchTeam": "variant",
    "boolean": "boolean",
    "cayuseResearchTeamBudgetImporter": "string",
    "number": "decimal(38,0)",
    "upload": "string",
    "richText": "string",
    "cayuseHumanEthicsStudySearch": "string",
    "cayuse-hazard-safety": "string",
}
FALLBACK_TYPE = "string"
BRIDGE_TYPE = "variant"

# Normalised field names that always become bridge fields (case-sensitive).
STANDARD_BRIDGES: tuple[str, ...] = (
    "instrument_type",
    "income_type",
    "Sponsor",
    "Prime_sponsor",
    "Admin_unit",
    "research_team",
    "terms_conditions",
    "restrictions",
    "reporting_requirements",
)

# Reserved words of the field-id normaliser: a normalised id whose upper-case form is one of
# these gets a leading underscore.
RESERVED_WORDS: tuple[str, ...] = (
    "ACCOUNT", "ALL", "ALTER", "AND", "ANY", "AS", "BETWEEN", "BY", "CASE", "CAST", "CHECK", "COLUMN",
    "CONNECT", "CONNECTION", "CONSTRAINT", "CREATE", "CROSS", "CURRENT", "CURRENT_DATE", "CURRENT_TIME",
    "CURRENT_TIMESTAMP", "CURRENT_USER", "DATABASE", "DELETE", "DISTINCT", "DROP", "ELSE", "EXISTS", "FALSE",
    "FOLLOWING", "FOR", "FROM", "FULL", "GRANT", "GROUP", "GSCLUSTER", "HAVING", "ILIKE", "IN", "INCREMENT",
    "INNER", "INSERT", "INTERSECT", "INTO", "IS", "ISSUE", "JOIN", "LATERAL", "LEFT", "LIKE", "LOCALTIME",
    "LOCALTIMESTAMP", "MINUS", "NATURAL", "NOT", "NULL", "OF", "ON", "OR", "ORDER", "ORGANIZATION",
    "QUALIFY", "REGEXP", "REVOKE", "RIGHT", "RLIKE", "ROW", "ROWS", "SAMPLE", "SCHEMA", "SELECT", "SET",
    "SOME", "START", "TABLE", "TABLESAMPLE", "THEN", "TO", "TRIGGER", "TRUE", "TRY_CAST", "UNION", "UNIQUE",
    "UPDATE", "USING", "VALUES", "VIEW", "WHEN", "WHENEVER", "WHERE", "WITH",
)

FIELD_NAME_MAX = 250
TENANT_ID_MAX = 254

# Deployed column type (as the warehouse listing spells it) -> column type.
DEPLOYED_TYPE_MAP: dict[str, str] = {
    "TEXT": "string",
    "NUMBER": "decimal(38,0)",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "VARIANT": "variant",
    "TIMESTAMP_NTZ": "timestamp_ntz",
}


@dataclass(frozen=True)
class HeaderColumn:
    """One header column: output name, top-level document key, and how it is read."""

    name: str
    key: str
    kind: str  # "text", "variant", "timestamp", "sha256"


@dataclass(frozen=True)
class ProductSpec:
    """Where a document family keeps its identity, version, tenant, elements and header."""

    name: str = "award"
    tenant_key: str = "tenantId"
    identity_key: str = "awardId"
    version_key: str = "modificationNumber"
    update_key: str = "updateDate"
    elements_key: str = "formElements"
    # Stored common columns of the intermediate table, in stored order.
    common: tuple[HeaderColumn, ...] = field(
        default_factory=lambda: (
            HeaderColumn("award_key", "awardId", "sha256"),
            HeaderColumn("tenant_id", "tenantId", "text"),
            HeaderColumn("tenant_key", "tenantId", "sha256"),
            HeaderColumn("award_id", "awardId", "text"),
            HeaderColumn("award_number", "awardNumber", "text"),
            HeaderColumn("project_id", "projectId", "text"),
            HeaderColumn("project_number", "projectNumber", "text"),
            HeaderColumn("project_title", "projectTitle", "text"),
            HeaderColumn("admin_team_members", "adminTeamMembers", "variant"),
            HeaderColumn("award_legacy_number", "awardLegacyNumber", "text"),
            HeaderColumn("review_status", "reviewStatus", "text"),
            HeaderColumn("create_date", "createDate", "timestamp"),
            HeaderColumn("update_date", "updateDate", "timestamp"),
            HeaderColumn("status_name", "statusName", "text"),
            HeaderColumn("status_key", "statusKey", "text"),
        )
    )
    # Header columns read but not stored.
    extra: tuple[HeaderColumn, ...] = field(
        default_factory=lambda: (
            HeaderColumn("create_user", "createdUser", "text"),
            HeaderColumn("update_user", "updatedUser", "text"),
        )
    )
    # The staging view reads the creation and update times uncast from other keys.
    view_overrides: tuple[HeaderColumn, ...] = field(
        default_factory=lambda: (
            HeaderColumn("create_date", "createdDate", "variant"),
            HeaderColumn("update_date", "updatedDate", "variant"),
        )
    )

    @property
    def key_column(self) -> str:
        return f"{self.name}_key"

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    @property
    def common_names(self) -> list[str]:
        return [c.name for c in self.common]

    @property
    def common_types(self) -> dict[str, str]:
        types = {"text": "string", "sha256": "string", "variant": "variant", "timestamp": "timestamp_ntz"}
        return {c.name: types[c.kind] for c in self.common}

    @property
    def staging(self) -> str:
        """Folder of the job's staged documents, which each family keeps for itself."""
        return f"_staging_{self.name}"

    @property
    def reports(self) -> str:
        return f"_reports_{self.name}"

    @property
    def inter_table(self) -> str:
        return f"inter_fact_{self.name}"

    @property
    def fact_table(self) -> str:
        return f"fact_{self.name}"

    def bridge_table(self, column: str) -> str:
        return f"brdg_{self.name}_{column.lower()}"


AWARD = ProductSpec()


def product_like_awards(name: str) -> ProductSpec:
    """A document family laid out like the awards, with ``name`` for 'award' in its keys, columns and tables."""
    common = tuple(HeaderColumn(c.name.replace("award", name), c.key.replace("award", name), c.kind) for c in AWARD.common)
    return replace(AWARD, name=name, identity_key=f"{name}Id", common=common)


PROPOSAL = product_like_awards("proposal")
