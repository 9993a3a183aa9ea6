['ap_hi < ap_lo', 'ap_hi fora [80, 250]', 'ap_lo fora [40, 150]',
 'height fora [120, 220] cm', 'weight fora [30, 200] kg']
