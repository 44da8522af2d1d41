"""Reference data for personal names: common given names, titles, and the letters and suffixes of each script."""

FEMALE = "female"
MALE = "male"
UNKNOWN = "unknown"

# Common given names by script and gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    ("latin", FEMALE): (
        "Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth Emily Emma Hannah Ingrid "
        "Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria Marie Mary María "
        "Monika Nathalie Olivia Patricia Sabine Sarah Sofia Sophie Susan"
    ).split(),
    ("latin", MALE): (
        "Alejandro Alexander Andreas Andrew Antonio Carlos Charles Christopher Daniel David François George Hans "
        "Henry Jacques James Javier John Joseph José Juan Jürgen Klaus Louis Lukas Manuel Matthew Michael Miguel "
        "Nicolas Pablo Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang"
    ).split(),
    (
        "cyrillic",
        FEMALE,
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", FEMALE): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία".split(),
    ("greek", MALE): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
}
GIVEN_NAME_GROUPS = {
    name: group for group, names in GIVEN_NAMES.items() for name in names
}

# Titles that precede a name, mapped to the gender they imply.
TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Srta госпожа κυρία".split(), FEMALE
    ),
    **dict.fromkeys(
        "Mr Sir Herr Herrn Monsieur Señor Sr господин κύριος".split(), MALE
    ),
    **dict.fromkeys("Dr Prof".split(), UNKNOWN),
}

# Consonants and vowels used to generate surrogate names.
LETTERS_BY_SCRIPT = {
    "latin": ("bcdfghklmnprstvz", "aeiou"),
    "cyrillic": ("бвгдзклмнпрстфш", "аеиоу"),
    "greek": ("βγδζθκλμνπρστφχ", "αεηιο"),
}

# Suffixes for surrogate given names.
GIVEN_NAME_ENDINGS = {
    ("latin", FEMALE): "a",
    ("latin", MALE): "o",
    ("cyrillic", FEMALE): "а",
    ("cyrillic", MALE): "ий",
    ("greek", FEMALE): "α",
    ("greek", MALE): "ος",
}

# Family name suffixes that indicate gender and are therefore preserved in surrogates.
FAMILY_NAME_ENDINGS = (
    "ova eva ová ska ski ov ev ова ева ина ская ов ев ин ский ου ος ης ας".split()
)

# The most common Korean family names, and syllables that are common in given names.
KOREAN_FAMILY_NAMES = "김이박최정강조윤장임"
KOREAN_SYLLABLES = {
    FEMALE: "나라리미숙순아연예은자혜희",
    MALE: "건규석식욱준철태한혁호환훈",
    UNKNOWN: "민선성수영원유윤재정주지진현",
}
