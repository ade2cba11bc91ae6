-- Manifest with the header of each file.
WITH kinds AS (
  SELECT file_id, export, path, header,
    CASE WHEN contains(path, 'BloodSample.csv') THEN 'blood'
         WHEN contains(path, 'OtherSample.csv') THEN 'other'
         WHEN contains(path, 'Personenvariablen.csv') THEN 'person'
         WHEN contains(path, 'General_information.csv') OR contains(path, 'Post-operative_course.csv')
           OR contains(path, 'BImmunosuppressive_Drugs.csv') OR contains(path, 'FImmunosuppressive_Drugs.csv')
           OR contains(path, 'TransplantProcOver.csv') OR contains(path, 'Transplant_proceedings_overview.csv')
           OR contains(path, 'Conditioning_Regimen.csv') OR contains(path, 'AntiInfProphy.csv')
           OR contains(path, 'Anti_infective_prophylaxis.csv') OR contains(path, 'BacterialComp.csv')
           OR contains(path, 'Bac_Bacterial_complications.csv') OR contains(path, 'Vir_Viral_complications.csv')
           OR contains(path, 'ParasiteComp.csv') OR contains(path, 'Par_Parasite_complications.csv')
           OR contains(path, 'Myc_Fungal_complications.csv') OR contains(path, 'Recipient_Information.csv') THEN 'form'
    END AS kind,
    CASE WHEN contains(path, 'General_information.csv') THEN 'General_information'
         WHEN contains(path, 'Post-operative_course.csv') THEN 'Post-operative_course'
         WHEN contains(path, 'BImmunosuppressive_Drugs.csv') THEN 'BImmunosuppressive_Drugs'
         WHEN contains(path, 'FImmunosuppressive_Drugs.csv') THEN 'FImmunosuppressive_Drugs'
         WHEN contains(path, 'TransplantProcOver.csv') OR contains(path, 'Transplant_proceedings_overview.csv') THEN 'TransplantProcOver'
         WHEN contains(path, 'Conditioning_Regimen.csv') THEN 'Conditioning_Regimen'
         WHEN contains(path, 'AntiInfProphy.csv') OR contains(path, 'Anti_infective_prophylaxis.csv') THEN 'AntiInfProphy'
         WHEN contains(path, 'BacterialComp.csv') OR contains(path, 'Bac_Bacterial_complications.csv') THEN 'BacterialComp'
         WHEN contains(path, 'Vir_Viral_complications.csv') THEN 'Vir_Viral_complications'
         WHEN contains(path, 'ParasiteComp.csv') OR contains(path, 'Par_Parasite_complications.csv') THEN 'ParasiteComp'
         WHEN contains(path, 'Myc_Fungal_complications.csv') THEN 'Myc_Fungal_complications'
         WHEN contains(path, 'Recipient_Information.csv') THEN 'Recipient_Information'
    END AS form_name,
    CASE WHEN contains(path, 'Niere') THEN 'Niere'
         WHEN contains(path, 'Herz') THEN 'Herz'
         WHEN contains(path, 'Stamm') THEN 'Stammzellen'
         WHEN contains(path, 'Pankreas') THEN 'Pankreas'
         WHEN contains(path, 'Lunge') THEN 'Lunge'
         WHEN contains(path, 'Leber') THEN 'Leber' END AS organ
  FROM export_files
), listing AS (
  SELECT export, path, min(file_id) AS file_id FROM export_files GROUP BY export, path
)
SELECT k.file_id, k.export, k.path, k.kind,
       CASE WHEN k.kind = 'form' THEN k.form_name END AS form,
       k.organ,
       e.file_id AS e_file_id, m.file_id AS m_file_id, c.file_id AS c_file_id,
       k.header
FROM kinds k
LEFT JOIN listing e ON e.export = k.export AND e.path = regexp_replace(k.path, '^(.*)\.csv', '\1(E).csv')
LEFT JOIN listing m ON m.export = k.export AND m.path = regexp_replace(k.path, '^(.*)\.csv', '\1(M).csv')
LEFT JOIN listing c ON c.export = k.export AND c.path = regexp_replace(k.path, '^(.*)\.csv', '\1(C).csv')
WHERE k.kind IS NOT NULL
