"""URLs labelled by hand, to learn the URL filter from.

Hosts of unwanted pages are invented and end in a reserved name.
"""

#: Gambling, adult content, drugs, loans, stolen goods, fake goods, links for sale, prizes and phishing.
UNWANTED = """
http://www.royal-casino-jackpot.example/free-spins/no-deposit-bonus
http://pokerstrike.example/texas-holdem/play-poker-online
https://luckyslots777.example/slot-machines/mega-jackpot
http://roulette-and-blackjack.example/live-dealer
https://m.bet-on-football.example/betting-odds/sign-up-bonus
http://sure-bets-today.example/tips/fixed-matches.html
https://bingo-spins.example/welcome-bonus?ref=22
http://onlinecasinos.example/reviews/best-casino-sites.html
http://lottery-winner.example/claim-your-prize/0192
https://vegas-gambling.example/baccarat
http://spielautomaten-echtgeld.example/online-casino-bonus
https://paris-sportifs-gagnants.example/casino-en-ligne
http://apuestas-seguras.example/tragaperras-gratis
https://sportsbook-wagers.example/bet-now
http://slots4cash.example/jackpots/
https://forum.rose-garden.example/profile/online-casino-slots
http://blog.family-recipes.example/2019/04/best-poker-sites-bonus-codes
http://old-town-choir.example/wp-content/betting-tips-jackpot.html
https://villagehall.example/?p=1/free-casino-spins
http://bike-repairs.example/links/play-roulette-online.php
http://cheap-viagra-online.example/no-prescription
https://buycialis.example/generic-pills/overnight-shipping
http://discount-pharmacy-meds.example/xanax-without-prescription
https://tramadol-pills.example/order-now
http://rx-meds-store.example/buy-levitra-cheap
https://potenzmittel-rezeptfrei.example/viagra-kaufen
http://pastillas-baratas.example/comprar-viagra-sin-receta
https://steroids-shop.example/buy-anabolic-steroids
http://miracle-diet-pills.example/lose-weight-fast
https://weightlosspills.example/fat-burner/free-trial
http://school-band.example/gallery/buy-viagra-pills-online.html
https://dental-office.example/news/cheap-cialis-generic
http://poetry-corner.example/2020/11/order-xanax-pills
http://hot-xxx-videos.example/free-porn
https://pornotube.example/amateur/sex-videos
http://www.sexcams-live.example/nude-girls
https://adult-webcams.example/hot-cams/xxx
http://escort-girls.example/city/escorts
https://nudepics.example/gallery/naked-celebrities
http://xxxmovies.example/hardcore/17
https://hentai-porn.example/free-xxx
http://erotic-stories-sex.example/adult-only
https://hookup-tonight.example/sex-dating
http://rencontres-coquines.example/sexe-gratuit
https://sexkontakte.example/porno-kostenlos
http://contactos-sexo.example/videos-porno
https://naughty-singles.example/adult-dating/join-free
http://stamp-club.example/forum/free-porn-videos-xxx
https://cooking-class.example/uploads/nude-cams-sex.html
http://quickpaydayloans.example/bad-credit-ok
https://instant-cash-loans.example/no-credit-check/apply
http://payday-advance.example/get-cash-now
https://kredit-ohne-schufa.example/sofort-geld
http://prestamos-rapidos.example/dinero-urgente
https://make-money-fast.example/work-from-home/earn-5000-a-week
http://get-rich-quick.example/secret-system
https://bitcoin-doubler.example/double-your-crypto
http://crypto-giveaway.example/send-btc-get-double
https://forex-robot-profits.example/guaranteed-profit
http://binary-options-signals.example/earn-money-daily
https://chess-society.example/tags/payday-loans-instant-cash
http://warez-downloads.example/full-crack/keygen
https://cracked-software.example/serial-keys/photo-editor-crack
http://keygens.example/activator/license-key-generator
https://free-torrents.example/movies/full-hd-torrent
http://nulled-scripts.example/themes/nulled-download
https://pirated-movies.example/watch-free-full-movie
http://serialz.example/cracks/serial-number
https://game-cheats-hacks.example/unlimited-coins-hack
http://hacked-accounts.example/buy-accounts-cheap
https://parish-news.example/files/keygen-crack-torrent.html
http://replica-watches.example/luxury-replicas/cheap
https://fake-handbags-outlet.example/designer-replica
http://cheapreplicas.example/replica-sunglasses
https://fake-passports.example/buy-fake-id
http://counterfeit-notes.example/buy-fake-money
https://diploma-no-exam.example/buy-fake-degree
http://buy-followers.example/10000-followers-cheap
https://get-likes-fast.example/buy-likes-and-views
http://backlinks-4-sale.example/seo-links/pagerank
https://linkfarm.example/link-exchange/submit-your-link
http://cheap-traffic.example/buy-website-traffic
https://seo-backlinks.example/1000-backlinks-offer
http://article-spinner.example/autoblog/spam-tools
https://bulk-email-lists.example/email-blaster/spam
http://free-iphone-winner.example/claim-prize-now
https://you-are-a-winner.example/congratulations/claim
http://gift-card-generator.example/free-gift-cards
https://survey-rewards.example/win-free-prizes
http://free-prizes.example/lucky-visitor/claim-reward
https://secure-login-verify.example/account/confirm-password
http://account-suspended.example/verify-your-identity/login.php
https://update-billing-info.example/signin/verify-card
http://bank-login-alert.example/confirm-account-details
https://webmail-verify.example/password-expired/login
http://your-pc-is-infected.example/call-support-now
https://virus-alert.example/scan-now/download-cleaner.exe
http://psychic-love-spells.example/bring-back-lover
https://hot-offers.example/best-deal-ever/click-here
http://click-here-now.example/redirect/free-offer
""".split()

#: Ordinary pages, among them ones whose words contain or resemble those above.
ORDINARY = """
https://en.wikipedia.org/wiki/History_of_mathematics
https://www.bbc.com/news/science-environment-56837908
https://www.theguardian.com/politics/2021/may/06/local-elections-results
https://www.nytimes.com/2020/03/11/health/hospital-doctors.html
https://www.lemonde.fr/culture/article/2022/01/12/cinema.html
https://www.spiegel.de/wirtschaft/energie-preise-a-1234.html
https://elpais.com/internacional/2021-10-03/noticias.html
https://www.reuters.com/markets/companies
https://www.gov.uk/student-loans/repayment
https://www.nasa.gov/missions/webb-telescope
https://www.cdc.gov/vaccines/index.html
https://ec.europa.eu/commission/presscorner/detail/en
https://www.bundestag.de/dokumente/protokolle
https://www.service-public.fr/particuliers/vosdroits
https://www.essex.gov.uk/adult-education/courses
https://www.sussex.ac.uk/study/undergraduate
https://web.mit.edu/physics/people/faculty
https://www.cam.ac.uk/research/news
https://campus.university.example/library/opening-hours
https://www.uni-heidelberg.de/de/studium
https://arxiv.org/abs/1706.03762
https://www.nature.com/articles/s41586-020-2649-2
https://pubmed.ncbi.nlm.nih.gov/31978945
https://link.springer.com/chapter/10.1007/carbon-dating-methods
https://www.jstor.org/stable/2118559
https://docs.python.org/3/library/functions.html
https://github.com/apache/spark/pulls
https://stackoverflow.com/questions/11227809/sorted-array
https://developer.mozilla.org/en-US/docs/Web/JavaScript
https://spark.apache.org/docs/latest/sql-programming-guide.html
https://www.kernel.org/doc/html/latest/process/submitting-patches.html
https://learn.microsoft.com/en-us/windows/release-health
https://downloads.software.example/releases/free-software/v2.4.1
https://www.postgresql.org/download/linux
https://www.amazon.com/books-used-textbooks
https://www.ikea.com/us/en/cat/pillows-and-bedding
https://shop.shoes.example/discount-winter-boots/size-42
https://www.furniture-store.example/sale/kitchen-tables
https://www.cameras.example/reviews/lenses/50mm
https://electronics.example/phones/accessories/chargers?page=2
https://www.booking.com/city/it/rome.html
https://www.tripadvisor.com/Restaurants-Lisbon
https://cheap-flights.example/london-to-madrid
https://www.lonelyplanet.com/iceland/travel-guide
https://hotel-alpenblick.example/zimmer/preise
https://www.deutschebahn.com/de/fahrplan
https://www.nationalrail.co.uk/stations/york
https://www.allrecipes.com/recipe/spinach-lasagna
https://www.bakery.example/recipes/crackers-and-bread
https://recettes.example/desserts/tarte-aux-pommes
https://recetas.example/cocina/tortilla-de-patatas
https://wine-and-cheese.example/vineyards/tasting-notes
https://www.gardening.example/vegetables/growing-tomatoes
https://botanic-garden.example/caterpillars-and-butterflies
https://www.weather.gov/forecast/boston
https://weather.example/winter-storm-warning
https://www.espn.com/soccer/match/report
https://www.uefa.com/championsleague/fixtures-results
https://tennis-club.example/members/court-booking
https://www.olympics.com/en/athletes
https://cycling.example/routes/alps/stage-7
https://www.mayoclinic.org/diseases-conditions/asthma/symptoms-causes
https://www.nhs.uk/medicines/paracetamol-for-adults
https://physiotherapist.example/spine-exercises
https://specialist-clinic.example/appointments/cardiology
https://www.redcross.org/donate/blood
https://www.unicef.org/press-releases
https://www.imf.org/en/Publications/reports
https://www.worldbank.org/en/country/kenya/overview
https://credit-union.example/savings/mortgage-rates
https://www.linkedin.com/jobs/engineering
https://www.youtube.com/watch?v=abc123
https://twitter.com/openstreetmap/status/1234
https://www.reddit.com/r/askhistorians/comments/9x1
https://medium.com/@writer/how-to-write-better-essays
https://family-blog.wordpress.com/2016/08/21/summer-holiday
https://knitting-patterns.blogspot.com/2014/02/warm-socks.html
https://photos.example/albums/mountains/sunset.jpg
https://www.imdb.com/title/tt0111161
https://www.metmuseum.org/art/collection/search/436535
https://www.louvre.fr/expositions-et-evenements
https://orchestra.example/concerts/season-tickets
https://radio.example/programmes/jazz-hour/episode-14
https://www.goodreads.com/book/show/2657
https://www.gutenberg.org/ebooks/1342
https://public-library.example/children/story-time
https://local-history.example/archives/railway-station
https://primary-school.example/parents/term-dates
https://www.scouts.org.uk/volunteers
https://animal-shelter.example/dogs/adoption-form
https://www.wwf.org/species/tiger
https://city-council.example/planning/applications/2021-0345
https://court-records.example/judgments/appeal
https://law-firm.example/services/employment-contracts
https://architects.example/projects/timber-house
https://plumber.example/contact-us
https://www.toyota.com/hybrid/owners-manual
https://machine-tools.example/products/updating-firmware
https://chemistry.example/analysis/essays/periodic-table
https://www.mozilla.org/about/privacy-policy
""".split()
