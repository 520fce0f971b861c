-- Report rows with the exact export status Failed: 'title'.
SELECT seq, source_id, folder FROM migration_report WHERE export_status = 'Failed: ''title'''
