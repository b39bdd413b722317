"""Fixed lookups used by the value fills and the random country tag.

The spellings are those of the source systems (Spanish names, unaccented
'Turquia'), so they must stay exactly as written here.
"""

# Country name -> two-letter country code (matched exactly, case-sensitive).
COUNTRY_CODES = {
    "Brasil": "BR",
    "Colombia": "CO",
    "Ecuador": "EC",
    "España": "ES",
    "Holanda": "NL",
    "India": "IN",
    "Italia": "IT",
    "Suiza": "CH",
    "Turquia": "TR",
}

# Lower-cased country name -> ocean (or sea) the country is filed under.
COUNTRY_OCEANS = {
    "brasil": "Atlantico",
    "colombia": "Pacifico",
    "ecuador": "Pacifico",
    "españa": "Mediterraneo",
    "holanda": "Atlantico",
    "india": "Indico",
    "italia": "Mediterraneo",
    "suiza": "Mediterraneo",
    "turquia": "Indico",
}

# Lower-cased town name -> airport code used as the town code.
TOWN_CODES = {
    "amsterdam": "AMS",
    "ankara": "ESB",
    "asuncion": "ASU",
    "bombay": "BOM",
    "madrid": "MAD",
    "quito": "UIO",
    "rio de janeiro": "GIG",
    "roma": "FCO",
}

# Country codes a customer record may be tagged with, in draw order.
ISO_CODE_CHOICES = ["EC", "IT", "TR", "ES", "CO", "CH", "NL", "IN", "BR"]

# Lower-cased keys of COUNTRY_CODES, for fills that ignore case and outer spaces.
COUNTRY_CODES_BY_KEY = {name.lower(): code for name, code in COUNTRY_CODES.items()}
