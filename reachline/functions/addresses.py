"""SQL expression builders for email addresses and National Provider Identifiers (NPIs)."""


def mail_domain(email: str) -> str:
    """Extract the lowercased, trimmed domain after the last ``@``, or null if there is none."""
    domain = f"nullif(trim(lower(substring_index({email}, '@', -1))), '')"
    return f"if(contains({email}, '@'), {domain}, NULL)"


def normalize_email(email: str) -> str:
    """Lowercase and trim an email. Null unless it has exactly one ``@`` with text on both sides."""
    return rf"if(trim({email}) RLIKE r'\A[^@]+@[^@]+\z', trim(lower({email})), NULL)"


def valid_npi_or_null(npi: str) -> str:
    """Return the NPI if it is ten digits and not the all-zero placeholder, otherwise null."""
    return rf"if({npi} RLIKE r'\A[0-9]{{10}}\z' AND {npi} != '0000000000', {npi}, NULL)"
