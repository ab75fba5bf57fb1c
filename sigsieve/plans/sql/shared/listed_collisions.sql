-- Every collision with its features and factors as lists.
SELECT *,
       [m_ctcorr, etmiss, etmissphi, metsig_new, m_t, m_bb, m_b1l, m_b2l, amt2,
        ptl1, ptb1, ptb2, ptj1, ptj2, ptj3,
        b1_quantile, b2_quantile, j1_quantile, j2_quantile, j3_quantile,
        phil1, phib1, phib2, phij1, phij2, phij3,
        etal1, etab1, etab2, etaj1, etaj2, etaj3, drb1b2, drl1b1, drl1b2] AS raw,
       [mceventweight, hfscale_pb, jvtsf, puwgt, bjetsf, muonsf, electronsf,
        muontriggersf_fix, electrontriggersf_fix, isttbarmet200_ok, yearweight] AS factors
FROM collisions
