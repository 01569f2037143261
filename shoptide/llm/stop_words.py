"""Stop words, whose ratio in a text distinguishes prose from menus, lists and noise."""

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his i if in is it
    its not of on or she that the their there they this to was we were when which who will with
    would you

    aber als am an auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat
    ich im in ist mit nach nicht oder sich sie sind und von war werden wie wir wird zu zum zur

    à au aux avec ce cette dans de des du elle en est et il ils je la le les mais ne nous ont ou par
    pas plus pour que qui sa se ses son sont sur un une vous

    al como con de del el en es esta este ha la las le lo los más no o para pero por que se sin su
    sus un una y ya
    """.split())
