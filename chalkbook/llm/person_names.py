"""Word lists for detecting person names and inferring their gender and script."""

# Common given names by script and gender. Names that are also everyday words are excluded.
GIVEN_NAMES = {
    ("latin", "female"): """
        alice amanda amélie ana anna barbara beatriz camille carmen catherine charlotte chloé claire claudia elena
        elizabeth emily emma fatima françoise hannah helga isabel isabelle jane jennifer jessica julia karen katharina
        laura linda lisa lucía margaret maria maría marie mary monika nathalie olivia patricia petra priya sabine sarah
        sofia sophie susan ursula""",
    ("latin", "male"): """
        ahmed alejandro andreas andrew antoine antonio carlos charles christopher daniel david dieter diego edward
        francisco françois george hans jacques james javier jean john josé joseph juan jürgen kevin klaus luis manuel
        matthew michael michel miguel mohammed nicolas pablo paul pedro peter philippe pierre rahul richard robert
        stefan steven thomas william wolfgang""",
    (
        "cyrillic",
        "female",
    ): "анастасия анна екатерина елена ирина мария наталья ольга светлана татьяна",
    (
        "cyrillic",
        "male",
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
    ("greek", "female"): "αικατερίνη βασιλική γεωργία ελένη μαρία σοφία",
    ("greek", "male"): "γεώργιος γιάννης δημήτρης κωνσταντίνος νίκος χρήστος",
}

# Honorifics that precede a name.
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Miss",
    "Dr",
    "Prof",
    "Herr",
    "Herrn",
    "Frau",
    "Monsieur",
    "Madame",
    "Mme",
    "Mlle",
    "Señor",
    "Señora",
    "Señorita",
    "Sr",
    "Sra",
    "Господин",
    "Госпожа",
)

# Surname suffixes that indicate gender.
GENDERED_ENDINGS = (
    "ová",
    "ova",
    "eva",
    "ov",
    "ev",
    "ska",
    "ski",
    "dóttir",
    "son",
    "ова",
    "ева",
    "ина",
    "ская",
    "ов",
    "ев",
    "ин",
    "ский",
    "ος",
    "ου",
    "ης",
    "ας",
    "η",
)
