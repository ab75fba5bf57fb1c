WITH finite AS (
    SELECT event_id, tree_name, IF(isfinite(COLUMNS('^(p.*)$')), COLUMNS('^(p.*)$'), NULL) AS "\1" FROM jet_events),
angles AS (
    SELECT event_id, tree_name, IF(phi_met > pi(), phi_met - 2 * pi(), phi_met) AS met,
           list_transform([{pt: pt_1bjet, spare: phi_met}, {pt: pt_2bjet, spare: phi_4jet}], lambda b:
               CASE WHEN b.pt IS NULL OR b.pt <= 0 THEN -99
                    WHEN b.pt = pt_4jet THEN phi_4jet WHEN b.pt = pt_3jet THEN phi_3jet
                    WHEN b.pt = pt_2jet THEN phi_2jet WHEN b.pt = pt_1jet THEN phi_1jet
                    WHEN pt_1bjet = pt_2bjet THEN b.spare ELSE -99 END)
           || [phi_1jet, phi_2jet, phi_3jet, phi_4jet] AS phis
    FROM finite)
SELECT event_id, tree_name, d[1] AS new_phib1_2ls, d[2] AS new_phib2_2ls,
       d[3] AS new_phij1_2ls, d[4] AS new_phij2_2ls, d[5] AS new_phij3_2ls, d[6] AS new_phij4_2ls
FROM (SELECT *, list_transform(phis, lambda a: IF(abs(a) > 4, -99, met - a)::FLOAT) AS d FROM angles)
