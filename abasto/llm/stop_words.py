"""Common English, German, French and Spanish stop words, used to detect natural-language prose."""

STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i in is it its not of on or she
    that the their they this to was we were which will with you

    aber als auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im ist
    mit nach nicht sich sie sind und von war wie wird zu

    au aux avec ce dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que
    qui se sont sur un une à

    al como con del el ha las lo los más no o para pero por su sus una y
    """.split())
