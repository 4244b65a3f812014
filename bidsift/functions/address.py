"""Feature expressions for dotted IPv4 addresses. Malformed octets yield null instead of failing the job."""

# First-octet range of each address class; any other value maps to INVALID_CLASS.
ADDRESS_CLASSES = {
    "A": (1, 127),
    "B": (128, 191),
    "C": (192, 223),
    "D": (224, 239),
    "E": (240, 255),
}
INVALID_CLASS = "I"


def extract_octet(address: str, position: int) -> str:
    """Extract the octet at a 1-based position as a 32-bit integer, without validating its range."""
    octet = f"split_part({address}, '.', {position})"
    return rf"if({octet} RLIKE r'^ *[+-]?[0-9]+ *\z', try_cast({octet} AS INT), NULL)"


def address_class(first_octet: str) -> str:
    """Return the IPv4 address class based on the first octet."""
    when_clauses = " ".join(
        f"WHEN {first_octet} BETWEEN {low} AND {high} THEN '{name}'"
        for name, (low, high) in ADDRESS_CLASSES.items()
    )
    return f"CASE {when_clauses} ELSE '{INVALID_CLASS}' END"


def network_scope(first_octet: str, second_octet: str) -> str:
    """Return 'Private' for addresses in 10/8, 169.254/16, 172.16/12 or 192.168/16, otherwise 'Public'."""
    return f"""if(
        {first_octet} = 10
        OR ({first_octet} = 169 AND {second_octet} = 254)
        OR ({first_octet} = 172 AND {second_octet} BETWEEN 16 AND 31)
        OR ({first_octet} = 192 AND {second_octet} = 168),
        'Private', 'Public')"""
