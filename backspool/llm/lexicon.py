"""Default word lists, which can be overridden through operator settings."""

# Stop words: the most frequent articles, pronouns, prepositions, conjunctions and auxiliaries of each language.
_COMMON = {
    "en": "a an and are as at be been by can did do does for from had has have he how i if in is it not of on or "
    "she that the there they this to was we were what when which who will with you",
    "de": "aber als am auch auf aus bei das dem den der des die ein eine einen für hat ich im ist mit nach nicht "
    "sich sie sind und von war wie wird zu",
    "es": "al como con de del el en es la las lo los no para pero por que se su un una y",
    "fr": "au avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une",
}
COMMON_WORDS = tuple(
    sorted({word for words in _COMMON.values() for word in words.split()})
)

# Common words that are also given names.
NAME_LIKE_WORDS = ("al", "elle", "will")

# English numerals that are written as one word.
NUMBER_WORDS = tuple(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen""".split()
)

# Units of length, mass, volume, time, speed, temperature, currency and proportion, with their spelling variants.
UNITS = tuple(tuple(spellings.split()) for spellings in """
    mm millimeter millimeters, cm centimeter centimeters, m meter meters metre metres,
    km kilometer kilometers kilometre kilometres, inch inches, ft foot feet, yard yards, mile miles,
    mg, g gram grams, kg kilogram kilograms, ton tons, tonne tonnes, oz ounce ounces, lb lbs pound pounds,
    ml, l liter liters litre litres, cup cups, pint pints, gallon gallons,
    ms, sec second seconds, min minute minutes, h hour hours, day days, week weeks, month months, year years,
    mph, kph, knot knots, degree degrees, celsius, fahrenheit, kelvin,
    $ dollar dollars, € euro euros, £, ¥ yen, cent cents, % percent""".split(","))
