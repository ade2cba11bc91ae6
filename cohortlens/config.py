"""Fixed vocabulary of the cohort exports.

These values describe how the study's exports are laid out and coded. Every
operator takes them as defaults and accepts other values, so the same jobs
also run on exports with other forms, centres or milestones.
"""

from __future__ import annotations

# The 12 form files the reports read: the canonical form name first, then the
# other file names the same form has been exported under.
FORMS: tuple[tuple[str, ...], ...] = (
    ("General_information",),
    ("Post-operative_course",),
    ("BImmunosuppressive_Drugs",),
    ("FImmunosuppressive_Drugs",),
    ("TransplantProcOver", "Transplant_proceedings_overview"),
    ("Conditioning_Regimen",),
    ("AntiInfProphy", "Anti_infective_prophylaxis"),
    ("BacterialComp", "Bac_Bacterial_complications"),
    ("Vir_Viral_complications",),
    ("ParasiteComp", "Par_Parasite_complications"),
    ("Myc_Fungal_complications",),
    ("Recipient_Information",),
)

# Non-form files, as (file name contained in the path, kind).
SAMPLE_AND_PERSON_FILES: tuple[tuple[str, str], ...] = (
    ("BloodSample.csv", "blood"),
    ("OtherSample.csv", "other"),
    ("Personenvariablen.csv", "person"),
)

# Centre of an export: (token contained in the export name, centre), tested in
# this order; the first token found wins, so HDP names give HD.
CENTER_RULES: tuple[tuple[str, str], ...] = (
    ("HD", "HD"),
    ("KUM", "KUM"),
    ("MRI", "MRI"),
    ("TUE", "TUE"),
    ("MHH", "MHH"),
    ("HDP", "HDP"),
    ("MHHP", "MHH"),
)

# Organ of a file: (token contained in the path inside the export, organ),
# tested in this order.
ORGAN_RULES: tuple[tuple[str, str], ...] = (
    ("Niere", "Niere"),
    ("Herz", "Herz"),
    ("Stamm", "Stammzellen"),
    ("Pankreas", "Pankreas"),
    ("Lunge", "Lunge"),
    ("Leber", "Leber"),
)

# Organ columns of the cross tables, in their display order.
ORGANS: tuple[str, ...] = ("Herz", "Leber", "Lunge", "Niere", "Pankreas", "Stammzellen")

# Record columns of a form file; every other header name is a field.
PATIENT_PREFIX = "Patient"
DOCUMENT_COLUMN = "Dokument"
CONTAINER_COLUMN = "Container"
STATUS_COLUMN = "Status"
ENTRY_DATE_COLUMN = "Erfassungsdatum"
RECORD_COLUMNS: tuple[str, ...] = (DOCUMENT_COLUMN, CONTAINER_COLUMN, STATUS_COLUMN, ENTRY_DATE_COLUMN)

# Cell texts that mean "no value".
NULL_TEXTS: tuple[str, ...] = ("NA", "")

# Status code of a final record.
STATUS_FINAL = 2

# Entry-state code meaning "missing", and the mandatory flag meaning "yes".
STATE_MISSING = "3"
MANDATORY_YES = "Ja"

# Follow-up milestones in months after transplant, and the tolerance in days.
MILESTONES: tuple[int, ...] = (3, 6, 9, 12)
TOLERANCE_DAYS = 28

# Report date used when none is given.
DEFAULT_AS_OF = "2024-07-01"

# Form labels of the quality reports: a label containing the token is shown as the text.
FORM_LABELS: tuple[tuple[str, str], ...] = (
    ("AntiInf", "Antinfectiouse prophylaxis"),
    ("Bacteri", "Bacterial complications"),
    ("Parasi", "Parasite complications"),
)

# Sample type shown for a sample whose code has no meaning.
UNKNOWN_SAMPLE_TYPE = "keine Angabe"

# Label of the margin row and column of the cross tables, and of a null organ column.
TOTAL = "Total"
UNKNOWN = "unknown"

# Form names used by the population and follow-up reports.
GENERAL_FORM = "General_information"
RECIPIENT_FORM = "Recipient_Information"
TX_DATE_KEY = "TxDate"
VISIT_DATE_KEY = "DateFU"

# Complication forms with the type they record, the field holding the onset
# date, and the days after a transplant in which a complication counts.
COMPLICATION_FORMS: tuple[tuple[str, str], ...] = (
    ("BacterialComp", "bacterial"),
    ("Vir_Viral_complications", "viral"),
    ("ParasiteComp", "parasitic"),
    ("Myc_Fungal_complications", "fungal"),
)
ONSET_FIELD = "Beginn"
COMPLICATION_DAYS = 365

# Laboratory values of a visit, as (field, column).
LABORATORY_FIELDS: tuple[tuple[str, str], ...] = (("Kreatinin", "creatinine"), ("Tacrolimus_Spiegel", "tacrolimus"))

# Person variables that tell people apart: year of birth, sex, blood group and height.
IDENTITY_FIELDS: tuple[str, ...] = ("Geburtsjahr", "Geschlecht", "Blutgruppe", "Groesse_cm")
