-- The values that each enumerated column may hold.
SELECT column_name, lower(unnest(allowed)) AS value
FROM (VALUES
    ('warrant_type', ['Search', 'Arrest', 'Seizure', 'Detention', 'Surveillance', 'Tracking',
                      'Wiretap', 'Subpoena', 'Device Search', 'Data Access']),
    ('event_type', ['interrogation', 'search', 'court filing', 'Suspect handling',
                    'Witness interview', 'Scene search', 'Evidence collection',
                    'Surveillance operation', 'Area canvass', 'Stakeout operation', 'Lead update',
                    'Tip received']),
    ('evidence_type', ['weapon', 'digital file', 'biological sample', 'physical', 'chemical']),
    ('transfer_reason', ['sent to lab', 'stored', 'retrieved for court', 'archived', 'destroyed',
                         'transferred to another department']),
    ('technique_used', ['DNA profiling', 'Blood typing', 'Fingerprint comparison',
                        'Footprint analysis', 'Drug testing', 'Bullet comparison',
                        'Firearm examination', 'Toxicology test', 'Explosive residue',
                        'Gunshot residue', 'Computer forensics', 'Network analysis',
                        'Trace detection', 'Evidence preservation', 'Scene reconstruction']),
    ('jrole', ['Chief Judge', 'Trial Judge', 'Magistrate', 'Justice', 'Appellate', 'Senior Judge'])
) AS lists (column_name, allowed)
