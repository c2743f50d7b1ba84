"""Word lists and Java regular expressions for detecting personally identifiable information (PII)."""

# Common given names by script and gender. Replacements are drawn from the same list as the original name.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Amanda Anna Barbara Camille Carmen Chloé Claire Elena Elizabeth Emily Emma Fatima Hannah Isabel Jane
        Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary Monika Olivia Patricia
        Priya Sabine Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "latin",
        "male",
    ): """
        Ahmed Andreas Andrew Antonio Bob Carlos Charles Daniel David François Hans Jacques James Javier John Jorge
        José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel Mohammed Nicolas Pablo Paul Peter Pierre
        Richard Robert Stefan Steven Thomas William Wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Пётр Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]

# Titles that precede a name. Abbreviated titles may end with a period.
ABBREVIATED_TITLES = "Dr Dra Mlle Mme Mr Mrs Ms Mx Prof Sr Sra Srta".split()
TITLES = "Frau Herr Herrn Madame Miss Monsieur Señor Señora Господин Госпожа".split()
# Titles that indicate gender.
GENDERED_TITLES = {
    "female": "Dra Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Srta Госпожа".split(),
    "male": "Herr Herrn Monsieur Mr Señor Sr Господин".split(),
}
# Surname particles, which are preserved when a name is replaced.
SURNAME_PARTICLES = "al bin da de del den der di dos du la le ten van von".split()

# Context words that indicate a person's name when they directly precede or follow capitalised words.
CUES_BEFORE = """
    asked author by called cc colleague contact customer dear emailed from hello hi invited met name named patient
    regards said says signed sincerely thank thanked thanks told with""".split()
CUES_AFTER = """
    added aged agreed answered argued asked believes called died explained married met noted replied said says signed
    spoke thinks told writes wrote""".split()
# Capitalised words that often precede a name but are not part of it.
SENTENCE_STARTERS = """
    After Also And As Ask At Before Best But By Call Cheers Contact Customer Dear For From Hello Hi However If In Later
    Meanwhile Now On Patient Please Regards Signed Sincerely So Thank Thanks That The Then This To Today When While With
    Yesterday""".split()
# Capitalised words that indicate a location, organisation or other non-person entity.
NON_PERSON_WORDS = """
    Act Airport America Association Avenue Award Bank Bridge Center Centre Church City College Commons Company
    Corporation Council County Court Department East Foundation Group Hospital Hotel Inc Institute International Island
    Kingdom Lake Library License Ltd Market Museum National New North Office Press Prize Republic River Road School
    Service Services Society South Square States Station Street Systems Times Union United Universe University
    Version World""".split()

# Surname suffixes that indicate gender.
GENDERED_SURNAME_SUFFIXES = "cka cki dóttir ová ska ski sson ев ева ин ина ов ова ская ский ας άς ης ής ος ός ου ού".split()

WORD_START = r"(?<![\p{L}\p{N}])(?=[\p{L}\p{N}+(_])"
WORD_END = r"(?![\p{L}\p{N}])"
NAME_WORD = r"(?:Ma?c|O['’])?\p{Lu}\p{Ll}{1,40}+"
OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
HEXTET = "[0-9A-Fa-f]{1,4}+"

_GIVEN_NAME_PATTERN = "|".join(ALL_GIVEN_NAMES)
_ABBREVIATED_TITLE_PATTERN = "|".join(ABBREVIATED_TITLES)
_TITLE_PATTERN = rf"(?:{_ABBREVIATED_TITLE_PATTERN})\.?|{'|'.join(TITLES)}"
_NOT_SENTENCE_STARTER = f"(?!(?:{'|'.join(SENTENCE_STARTERS)}){WORD_END})"
# A name part must not be a title or the start of an email address.
_NAME_PART_PATTERN = rf"(?!(?:{_TITLE_PATTERN}){WORD_END}){NAME_WORD}(?:-{NAME_WORD})?+(?![\p{{L}}\p{{N}}_.%+-]{{0,64}}+@)"
_NEXT_NAME_PART_PATTERN = rf"(?: \p{{Lu}}\.){{0,2}}+(?: (?:{'|'.join(SURNAME_PARTICLES)})(?= )){{0,2}}+ {_NAME_PART_PATTERN}"

# If several entity types match at the same position, the first listed takes precedence. Each pattern reads a bounded
# number of words, so scanning takes linear time. A "person" match is only a candidate and is validated downstream.
ENTITY_PATTERNS = {
    "email": (
        r"(?!\+)[\p{L}\p{N}]*+(?:[_.%+'’-]{1,8}+[\p{L}\p{N}]*+){0,32}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+"
    ),
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4})(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){2,6}(?: ?\d{1,3})?",
    "card": r"(?<!\d[.,])(?:\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{15,16})",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ipv4": rf"(?<!\d\.){OCTET}(?:\.{OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"[23fF][0-9A-Fa-f]{{3}}(?:(?::{HEXTET}){{7}}|(?::{HEXTET}){{0,5}}:(?::{HEXTET}){{1,6}})",
    "phone": (
        r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ .-]?\(?\d\)?){6,13}\d"
        r"|0\d(?:[ .]\d\d){4}"
        r"|0\d{2,4} \d{3,4} \d{3,4}"
    ),
    "person": (
        rf"(?=\p{{Lu}})(?:(?:(?:{_TITLE_PATTERN}) ){{1,3}}{_NAME_PART_PATTERN}(?:{_NEXT_NAME_PART_PATTERN}){{0,3}}"
        rf"|{_NOT_SENTENCE_STARTER}{_NAME_PART_PATTERN}(?:(?:{_NEXT_NAME_PART_PATTERN}){{1,3}}|, (?:{_GIVEN_NAME_PATTERN})(?=\h*+(?:[\r\n;)]|$)))"
        rf"|(?:{_GIVEN_NAME_PATTERN.upper()}) \p{{Lu}}{{2,40}}+)"
    ),
}
ENTITY_PATTERN = f"{WORD_START}(?:{'|'.join(ENTITY_PATTERNS.values())}){WORD_END}"
PERSON_PATTERN = f"{WORD_START}(?:{ENTITY_PATTERNS['person']}){WORD_END}"
ENTITY_OR_NAME_WORD_PATTERN = (
    f"{WORD_START}(?:{'|'.join(ENTITY_PATTERNS.values())}|{NAME_WORD}){WORD_END}"
)
# Cheap prefilter: every entity contains a digit, an at sign, a colon, or a capital letter after a word or title.
PII_PREFILTER_PATTERN = rf"[0-9@:\p{{Lu}}](?:(?<=[0-9@:])|(?<=[\p{{L}},] \p{{Lu}})|(?<=(?:{_ABBREVIATED_TITLE_PATTERN}|\p{{Ll}} \p{{Lu}})\. \p{{Lu}}))"

CUE_WINDOW_CHARS = 24
CUE_BEFORE_PATTERN = rf"(?i)\b(?:{'|'.join(CUES_BEFORE)})(?: is)?[,:]?\s+\z"
CUE_AFTER_PATTERN = (
    rf"\A(?:,? (?:who |has |had )?(?:{'|'.join(CUES_AFTER)}|was born)\b| ?[(<]\z)"
)
