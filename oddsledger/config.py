"""Release configuration and licence settings."""

import os
from dataclasses import dataclass, field

# Environment variables for the source's user and credential, and the length of the credential
# prefix that must never appear in a published record.
USER_ENV_VAR = "ODDSLEDGER_USER"
CREDENTIAL_ENV_VAR = "ODDSLEDGER_CREDENTIAL"
CREDENTIAL_FRAGMENT_LENGTH = 24

# Default as-of timestamp for point-in-time views: 2026-01-01T00:00:00Z.
DEFAULT_TIMESTAMP = 1767225600


@dataclass(frozen=True)
class License:
    """Licence terms included in every record and manifest."""

    usage_rights: str = "attribution_required"
    redistribution_allowed: str = "attribution_only"
    attribution_required: bool = True
    attribution_text: str = "Example market data"
    commercial_use_allowed: bool = False


@dataclass(frozen=True)
class ReleaseConfig:
    """Release settings: venue, licence, synthetic trade labels and the credential not to leak."""

    venue: str = "example"
    license: License = License()
    mark_prefix: str = "mark-"
    derivation_method: str = "last_price_change"
    credential: str | None = field(
        default_factory=lambda: os.environ.get(CREDENTIAL_ENV_VAR), repr=False
    )

    @property
    def credential_fragment(self) -> str | None:
        return self.credential[:CREDENTIAL_FRAGMENT_LENGTH] if self.credential else None


DEFAULT_CONFIG = ReleaseConfig()
