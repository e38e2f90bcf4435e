"""Small lowercase gazetteers for the PII labeling functions."""

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = frozenset("""
    alice andrew anna barbara daniel david elizabeth emily emma james jane jennifer jessica john
    joseph laura linda mary michael patricia paul peter richard robert sarah susan thomas william
    andreas hans julia jürgen klaus monika petra sabine stefan ursula wolfgang
    camille françois isabelle jacques jean marie michel nathalie philippe pierre sophie
    ana antonio carlos carmen francisco isabel javier josé juan luis manuel maria maría
    """.split())

# Common family names in the same languages.
FAMILY_NAMES = frozenset("""
    anderson brown clark davis jackson johnson jones lee miller moore smith taylor williams wilson
    becker fischer hoffmann meyer müller schmidt schneider schulz wagner weber
    bernard dubois dupont durand laurent lefebvre leroy martin moreau
    fernández garcia garcía gonzález lópez martínez pérez rodríguez sánchez
    """.split())

# Capitalised words that indicate an organisation, place or title rather than a person.
INSTITUTION_WORDS = frozenset("""
    airport bank city college commons company corporation county foundation gmbh hospital inc
    institute island lake licence license ltd museum national new public river saint san school
    software states united university
    """.split())

# Words that may be capitalised before a name but are not part of it.
NAME_PREFIX_WORDS = frozenset("""
    ask by call contact dear dr frau from hello herr hi madame miss monsieur mr mrs ms patient
    prof señor señora the to
    """.split())

# Card number (IIN) prefixes of the major payment networks.
CARD_PREFIXES = ("34", "35", "37", "4", "51", "52", "53", "54", "55", "6011", "65")

# Context keywords that signal each PII type.
CONTEXT_CUES = {
    "email": "contact correo courriel email mail reach write",
    "ip": "address client host ip login",
    "card": "account amex card carte credit debit karte mastercard payment tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon telephone teléfono téléphone",
    "ssn": "security social ssn taxpayer",
    "iban": "account compte cuenta iban konto transfer",
    "birth_date": "birth birthday born dob geboren nacido né née",
    "address": "address deliver home live lives resides ship",
    "name": "contact dear dr frau herr madame miss monsieur mr mrs ms name patient prof regards"
    " señor señora signed sincerely",
}

# Context keywords that signal a non-personal number or title.
IMPERSONAL_CUES = frozenset("""
    build checksum invoice isbn model order part published release released revision serial sku
    timestamp total tracking updated version
    """.split())
