"""Twelve synthetic patients covering every range and band boundary, with hand-computed results."""

EDGE_CSV = """\
id,age,gender,height,weight,ap_hi,ap_lo,cholesterol,gluc,smoke,alco,active,cardio,\
bp_category_encoded
1,10949,1,120,30,80,40,1,1,0,0,1,0,Normal
2,10950,1,220,200,250,150,1,1,1,0,1,1,Hypertensive Crisis
3,14600,2,119,29.9,79,90,3,1,2,0,0,1," Elevated "
4,18250,2,221,200.5,251,151,3,2,-1,1,1,2,Hypertension Stage 2
4,18250,2,221,200.5,251,151,3,2,0,1,1,1,Hypertension Stage 2
5,18300,1,165,70,130,39,1,3,x,0,1,0.7,stage 1
5,21900,1,160,65,135,85,4,1,0,0,1,1,Hypertension Stage 1
6,43800,2,170,80,110,70,1,1,0,0,1,1,normal
7,,1,,NA,,80,,1,0,0,1,0,
8,25550,3,170,80,120,120,1,1,0,0,1,1,Unknown
,20000,2,175,90,125,75,3,1,1,1,0,,Elevated
,20000,1,158,60,118,76,1,1,0,0,1,1,N/A
"""

# (positive cases, records with a diagnosis) for each of the six age bands.
CARDIO_RATES = {
    "Feminino": [(0, 1), (1, 1), (0, 0), (1, 2), (1, 1), (0, 0)],
    "Masculino": [(0, 0), (0, 0), (1, 1), (2, 2), (0, 0), (0, 0)],
}


def rates_by_gender(chart_df, count_column):
    """Collect a rate chart DataFrame into the same format as `CARDIO_RATES`."""
    rates = {}
    for row in sorted(chart_df.collect(), key=lambda row: row.position):
        rates.setdefault(row.gender_label, []).append((row[count_column], row.n_total))
    return rates
