-- uses: manifest_files
-- Files the reports read, with kind, form, organ and sidecar file ids.
SELECT file_id, export, path, kind, form, organ, e_file_id, m_file_id, c_file_id FROM manifest_files
