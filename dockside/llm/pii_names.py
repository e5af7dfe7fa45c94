"""Word lists for detecting personal names and generating synthetic ones."""

from typing import NamedTuple

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amanda Angela Anna Barbara Camille Carmen Claire Claudia Elena
        Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura
        Linda Lisa Lucia Margaret Maria Marie Mary Monika Nancy Olivia Patricia Priya Sabine Sandra
        Sarah Sofia Sophie Susan Ursula""",
    (
        "Latin",
        "male",
    ): """Ahmed Andrew Anthony Antonio Bob Carlos Charles Christopher Daniel David
        Diego Edward Francisco George Hans Henry Jacques James Javier John Jose Joseph Juan Klaus
        Louis Lukas Matthew Michael Miguel Mohammed Nicolas Paul Pedro Peter Philippe Pierre Richard
        Robert Stefan Thomas William Wolfgang""",
    (
        "Cyrillic",
        "female",
    ): """Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана
        Татьяна""",
    (
        "Cyrillic",
        "male",
    ): """Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел
        Сергей""",
    (
        "Greek",
        "female",
    ): "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    (
        "Greek",
        "male",
    ): "Αθανάσιος Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
}

# Honorifics that precede a name, keyed by the gender they imply.
TITLES = {
    "female": ("Frau", "Madame", "Miss", "Mme", "Mrs", "Ms", "Señora", "Sra"),
    "male": ("Herr", "Monsieur", "Mr", "Señor", "Sr"),
    None: ("Dr", "Prof"),
}

# Self-introduction phrases, and particles that may precede a surname.
INTRODUCTIONS = ("ich heiße", "je m'appelle", "me llamo", "my name is", "меня зовут")
PARTICLES = ("da", "de", "del", "den", "der", "di", "du", "la", "le", "van", "von")

# Chinese names: common surnames, titles that follow a name, and given-name characters.
HAN_SURNAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗郑"
HAN_TITLES = {"female": ("女士", "小姐"), "male": ("先生",)}
HAN_GIVEN = {
    "female": "芳娜敏静丽艳娟霞秀兰玲梅红英慧婷",
    "male": "伟强磊军洋勇杰涛明超刚平辉鹏华飞",
}


class NamePhonemes(NamedTuple):
    """Phonemes and endings for generating names in one script. Endings are `(female, male)`."""

    consonants: str
    vowels: str
    given_endings: tuple[str, str]
    surname_endings: tuple[str, str]


PHONEMES_BY_SCRIPT = {
    "Latin": NamePhonemes("bdfgklmnprstv", "aeiou", ("na", "no"), ("son", "son")),
    "Cyrillic": NamePhonemes("бвгдзклмнпрст", "аеиоу", ("на", "мир"), ("нова", "нов")),
    "Greek": NamePhonemes(
        "βγδζκλμνπρστ", "αειο", ("λία", "λιος"), ("πούλου", "πουλος")
    ),
}

VOWELS = "aeiouyàáâäèéêíîóôöúüаеёиоуыэюяαεηιουω"

# Suffixes used to classify a name as female when no name list or title gives its gender.
FEMALE_ENDING = "(?:a|а|я|α|η|ή|ου)$"
